"""License mentions in whole texts, found by ordered signature rules.

A rule is a pattern over the text's words with a label, a rank and two keywords. Rules of which a keyword is
absent are not tried. Of the places found, one that lies inside another is dropped, and of two rules
that match the same words the one with the higher rank stays. Only built-in functions are used.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.columns import bind, computed_once

#: Runs of ASCII characters that are no letter or digit part words; everything else is in a word.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: How an identifier tag reads among words.
TAG = "spdx license identifier"

#: Matches whose places are added up together.
BLOCK = 256

BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Label, keyword, title and versions of each license. Every text that a title matches holds the keyword, so
#: titles that share no words have a line each.
TITLES = [
    ("apache", "apache", "apache (?:software )?licen[cs]e", ["1.0", "1.1", "2.0"]),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e", ["1.0", "2.0", "3.0"]),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[cs]e", ["2.0", "2.1", "3.0"]),
    ("lgpl", "library general", "(?:gnu )?library general public licen[cs]e", ["2.0", "2.1", "3.0"]),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ["1.0", "3.0"]),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e", ["1.1", "1.2", "1.3"]),
    ("mit", "mit", "(?:the )?mit licen[cs]e", []),
    ("mit", "expat", "expat licen[cs]e", []),
    ("mit-0", "no attribution", "mit no attribution(?: licen[cs]e)?", []),
    ("x11", "x11", "x11 licen[cs]e", []),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", []),
    ("0bsd", "zero clause", "(?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?", []),
    ("bsd-2-clause", "clause", "(?:2 clause bsd|bsd 2 clause|two clause bsd)(?: licen[cs]e)?", []),
    ("bsd-2-clause", "simplified", "simplified bsd(?: licen[cs]e)?", []),
    ("bsd-3-clause", "clause", "(?:3 clause bsd|bsd 3 clause|three clause bsd)(?: licen[cs]e)?", []),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified) bsd(?: licen[cs]e)?", []),
    ("bsd-4-clause", "clause", "(?:4 clause bsd|bsd 4 clause|four clause bsd)(?: licen[cs]e)?", []),
    ("bsd-4-clause", "original bsd", "original bsd(?: licen[cs]e)?", []),
    ("isc", "isc", "isc licen[cs]e", []),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", []),
    ("libpng", "libpng", "libpng licen[cs]e", ["2.0"]),
    ("curl", "curl", "curl licen[cs]e", []),
    ("bsl", "boost", "boost software licen[cs]e", ["1.0"]),
    ("busl", "business source", "business source licen[cs]e", ["1.1"]),
    ("sspl", "server side", "server side public licen[cs]e", ["1.0"]),
    ("elastic", "elastic", "elastic licen[cs]e", ["2.0"]),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", "eclipse public licen[cs]e", ["1.0", "2.0"]),
    ("cddl", "development and distribution", "common development and distribution licen[cs]e", ["1.0", "1.1"]),
    ("cpl", "common public", "common public licen[cs]e", ["1.0"]),
    ("cpal", "public attribution", "common public attribution licen[cs]e", ["1.0"]),
    ("ipl", "ibm public", "ibm public licen[cs]e", ["1.0"]),
    ("apsl", "apple public", "apple public source licen[cs]e", ["1.0", "1.1", "1.2", "2.0"]),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e", []),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e", []),
    ("eupl", "european union", "european union public licen[cs]e", ["1.0", "1.1", "1.2"]),
    ("cecill", "cecill", "cecill(?: free software)? licen[cs]e(?: agreement)?", ["1.0", "2.0", "2.1"]),
    ("osl", "open software", "open software licen[cs]e", ["1.0", "2.0", "2.1", "3.0"]),
    ("afl", "academic free", "academic free licen[cs]e", ["1.1", "2.0", "2.1", "3.0"]),
    ("upl", "universal permissive", "universal permissive licen[cs]e", ["1.0"]),
    ("ncsa", "illinois", "university of illinois ncsa(?: open source)? licen[cs]e", []),
    ("postgresql", "postgresql", "postgresql licen[cs]e", []),
    ("php", "php", "php licen[cs]e", ["3.0", "3.01"]),
    ("ruby", "ruby", "ruby licen[cs]e", []),
    ("python", "python", "python software foundation licen[cs]e", ["2.0"]),
    ("openssl", "openssl", "openssl licen[cs]e", []),
    ("artistic", "artistic", "artistic licen[cs]e", ["1.0", "2.0"]),
    ("zpl", "zope", "zope public licen[cs]e", ["1.1", "2.0", "2.1"]),
    ("lppl", "latex project", "latex project public licen[cs]e", ["1.0", "1.2", "1.3c"]),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", ["1.0", "1.1"]),
    ("vim", "vim", "vim licen[cs]e", []),
    ("beerware", "beer", "beer ?ware licen[cs]e", []),
    ("unlicense", "unlicense", "(?:the )?unlicense", []),
    ("wtfpl", "what the fuck", "do what the fuck you want to public licen[cs]e", []),
    ("odbl", "open database", "open(?: data commons open)? database licen[cs]e", ["1.0"]),
    ("pddl", "public domain dedication", "(?:open data commons )?public domain dedication and licen[cs]e", ["1.0"]),
    ("cc0", "cc0", "cc0(?: universal)?", ["1.0"]),
    ("cc-by", "creative commons", "creative commons attribution(?: international| unported)?(?: licen[cs]e)?", ["2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: licen[cs]e)?", ["2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: licen[cs]e)?", ["2.0", "3.0", "4.0"]),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s(?: licen[cs]e)?", ["2.0", "3.0", "4.0"]),
]

#: Label and short name of licenses that are often called by it. It counts with a version, in a grant
#: ("released under MIT") or after an identifier tag, as the bare letters can mean something else.
SHORT_NAMES = [
    ("apache", "apache"), ("gpl", "gpl"), ("lgpl", "lgpl"), ("agpl", "agpl"), ("gfdl", "gfdl"), ("mit", "mit"), ("bsd", "bsd"), ("isc", "isc"),
    ("bsl", "bsl"), ("busl", "busl"), ("sspl", "sspl"), ("mpl", "mpl"), ("epl", "epl"), ("cddl", "cddl"), ("cpl", "cpl"), ("eupl", "eupl"),
    ("osl", "osl"), ("afl", "afl"), ("upl", "upl"), ("python", "psf"), ("artistic", "artistic"), ("ofl", "ofl"), ("wtfpl", "wtfpl"),
    ("odbl", "odbl"), ("cc-by", "cc by"), ("cc-by-sa", "cc by sa"), ("cc-by-nc", "cc by nc"), ("cc-by-nd", "cc by nd"),
]

#: Exceptions that follow a license after WITH in an identifier tag.
EXCEPTIONS = ["classpath-exception-2.0", "gcc-exception-3.1", "llvm-exception", "autoconf-exception-3.0", "bison-exception-2.2"]

#: Label, keyword and a sentence that stands in the license's own text or in its usual notice.
SENTENCES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "as is", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("bsl", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it"),
    ("proprietary", "reserved", "all rights reserved"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|to|into) the public domain"),
]


@dataclass(frozen=True)
class Rule:
    """Every text that ``pattern`` matches has words that begin with ``keyword``, and holds ``also``."""

    label: str
    keyword: str
    pattern: str
    rank: int
    also: str = ""


def _numbers(version: str) -> str:
    """A version's numbers as they stand among words; the zero of 2.0 may be left out."""
    return version.removesuffix(".0").replace(".", " ") + "(?: 0)?" * version.endswith(".0")


def _named(label: str, key: str, name: str, versions: list[str], short: bool = False) -> list[Rule]:
    """Rules for a name with each version and without one: in a grant, and by itself unless it is just a short name."""
    out, titled = [], name.endswith("licen[cs]e")
    for v in [*versions, ""]:
        full = f"{name}(?: ?v(?:ersion)? ?| ){_numbers(v)}(?: only| or later)?" if v else name
        grant = f"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?{full}"
        found = f"{label}-{v}" if v else label
        keys = ("licen", key) if titled else (key, " under ")
        out.append(Rule(found, keys[0], grant, 80 - (not v), keys[1]))
        if v or not short:
            keys = ("licen", key) if titled else (key, v[:1])
            out.append(Rule(found, keys[0], full, 60 - 20 * (not v), keys[1]))
    return out


def signature_rules() -> list[Rule]:
    """All rules, strongest first: identifier tags, license texts, grants with a version, names."""
    out = [Rule(label, key, words, 90) for label, key, words in SENTENCES]
    versions: dict[str, list[str]] = {}
    for label, key, title, own in TITLES:
        versions.setdefault(label, own)
        out += _named(label, key, title, own)
    for label, short in SHORT_NAMES:
        out += _named(label, short, short, versions.get(label, []), short=True)
    tagged = {short: label for label, short in SHORT_NAMES} | {label.replace("-", " "): label for label in versions}
    for words, label in tagged.items():
        for v in [*versions.get(label, []), ""]:
            name = f"{words}{f' {_numbers(v)}' if v else ''}(?: only| or later)?"
            out.append(Rule(f"{label}-{v}" if v else label, TAG, f"(?:{TAG}|or|and) {name}", 100 - (not v)))
    out += [Rule(x, TAG, f"with {x.replace('-', ' ').replace('.', ' ')}", 100) for x in EXCEPTIONS]
    return sorted(dict.fromkeys(out), key=lambda r: -r.rank)


def _words_in(part: Column) -> Column:
    """Words between the gaps at both ends of ``part``."""
    return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit(""))) - 1


def _bounded(words: str) -> str:
    return f"(?i)(?<= )(?:{words})(?= )"


def _places(text: Column, rule: Column) -> Column:
    """Every place in ``text`` that matches ``rule``, as characters from ``start`` up to ``end``.

    Places follow from the lengths of the matches and of what stands between them. They are added up in blocks,
    so that the lists that grow by one are short.
    """
    kind = "array<struct<start:int,end:int,rank:int,label:string>>"

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["gap"]
        place = F.struct(start.alias("start"), (start + step["n"]).alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"))
        return F.struct((start + step["n"]).alias("at"), F.concat(acc["hits"], F.array(place)).alias("hits"))

    def add_block(acc: Column, steps: Column) -> Column:
        block = F.aggregate(steps, F.struct(acc["at"].alias("at"), F.array().cast(kind).alias("hits")), add)
        return bind(block, lambda b: F.struct(b["at"].alias("at"), F.concat(acc["hits"], b["hits"]).alias("hits")))

    def blocks(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), lambda i: F.slice(steps, i, BLOCK))

    def located(found: Column) -> Column:
        steps = bind(F.split(text, rule["pattern"], -1), lambda gaps: F.transform(
            found, lambda f, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(f).alias("n"))))
        return F.aggregate(bind(steps, blocks), F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("hits")), add_block)["hits"]

    return bind(F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
                 lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(kind)))


def _surviving(hits: Column) -> Column:
    """Labels and best rank of the places that lie in no other.

    From left to right and longest first, a place lies in an earlier one exactly if it ends no
    later than the furthest end so far; of equal places the one with the higher rank comes first.
    """
    ordered = F.sort_array(F.transform(hits, lambda h: F.struct(
        h["start"].alias("start"), (-h["end"]).alias("back"), (-h["rank"]).alias("down"), h["label"].alias("label"))))
    empty = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("rank"))
    return F.aggregate(ordered, empty, lambda acc, h: F.when(-h["back"] <= acc["end"], acc).otherwise(F.struct(
        (-h["back"]).alias("end"), F.array_union(acc["labels"], F.array(h["label"])).alias("labels"),
        F.greatest(acc["rank"], -h["down"]).alias("rank"))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License mentions of every row of ``docs``, NULL and blank texts having none.

    ``n_words`` counts words; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the
    words of a base phrase stand one after another; ``labels`` adds what the signature rules find; ``score``
    is the strength of the best evidence. The table is read once and nothing is shuffled, so repeated
    rows give repeated results. Other columns are not looked at.
    """
    rules: dict[str, list[Rule]] = {}
    for r in signature_rules():
        rules.setdefault(r.keyword, []).append(r)
    listed = [{"keyword": f" {k}", "rules": [{"pattern": _bounded(r.pattern), "rank": r.rank, "label": r.label, "also": r.also} for r in own]}
              for k, own in rules.items()]
    table = F.from_json(F.lit(json.dumps(listed)), "array<struct<keyword:string,rules:array<struct<pattern:string,rank:int,label:string,also:string>>>>")
    text = F.concat(F.lit(" "), F.coalesce(F.col(text_col), F.lit("")), F.lit(" "))
    rows = docs.select(F.col(id_col).alias("doc_id"), computed_once(F.regexp_replace(text, GAP, " ")).alias("words"))
    rows = rows.withColumn("lowered", computed_once(F.lower("words")))
    words, phrases = F.col("words"), _bounded("|".join(BASE_PHRASES.values()))
    likely = F.when(F.contains("lowered", F.lit(" license ")), words)
    none = F.array().cast("array<string>")
    rows = rows.select("*", _words_in(words).cast("long").alias("n_words"), computed_once(F.split(likely, phrases, -1)).alias("parts"),
                       computed_once(F.regexp_extract_all(likely, F.lit(phrases), F.lit(0))).alias("places"),
                       F.array_compact(F.array(*[F.when(likely.rlike(_bounded(p)), F.lit(k)) for k, p in BASE_PHRASES.items()])).alias("base"))
    tried = F.filter(table, lambda k: F.contains(F.col("lowered"), k["keyword"]))
    rules_of = lambda k: F.filter(k["rules"], lambda r: F.contains(F.col("lowered"), r["also"]))
    hits = F.flatten(F.transform(F.flatten(F.transform(tried, rules_of)), lambda r: _places(words, r)))
    rows = rows.withColumn("found", computed_once(_surviving(hits)))
    some, base = F.coalesce(F.size("places"), F.lit(0)) > 0, F.coalesce("base", none)
    after_last = _words_in(F.element_at("parts", -1)) + F.size(F.split(F.element_at("places", -1), " "))
    return rows.select(
        "doc_id", "n_words", F.when(some, F.size("places")).otherwise(F.lit(0)).cast("long").alias("n_base"),
        F.when(some, _words_in(F.element_at("parts", 1))).cast("long").alias("first_word"),
        F.when(some, F.col("n_words") - after_last).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found.labels", none))), ",").alias("labels"),
        F.greatest(F.coalesce(F.col("found.rank") / 100, F.lit(0.0)), F.when(some, F.lit(0.4)).otherwise(F.lit(0.0))).alias("score"))
