"""Operators written with built-in functions: quality rules, license scan, source mix, placement."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.llm.license_scan import BASE_PHRASES, SHORT_NAMES, TAG, TITLES, scan_licenses, signature_rules
from tablelens.llm.placement import Shard, even_tree, place_on_shards
from tablelens.llm.quality import keep_good_texts, rate_quality
from tablelens.llm.source_mix import mix_sources
from tests.llm.conftest import prose


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= set(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_measures(make_docs, odd_texts):
    part = prose(random.Random(1), 11)
    rows = list(enumerate([*odd_texts, f"{part} middle {part} {part}", "# $ %\n# $ %\n\n"]))
    found = {r[0]: tuple(r[1:7]) for r in rate_quality(make_docs(rows)).collect()}
    assert found == {i: measures(t) for i, t in rows}


def test_good_texts_keep_their_columns(make_docs):
    rng = random.Random(2)
    good = "The cat and the dog. " + " ".join(f"It is {prose(rng, 3)} of the house." for _ in range(9))
    docs = make_docs([(1, good, "s", "en"), (2, "too short"), (3, None), (4, good.replace(" ", "*** ")), (1, good, "s", "en")])
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]


@pytest.mark.parametrize("text", [
    "Утром мы вышли из дома и пошли к реке, где уже ждали наши друзья. Они принесли хлеб, сыр и яблоки, а мы взяли чай IBM.",
    "Το πρωί βγήκαμε από το σπίτι και πήγαμε στο ποτάμι, όπου μας περίμεναν οι φίλοι μας με ψωμί, τυρί και πολλά μήλα.",
    "خرجنا في الصباح من البيت وذهبنا إلى النهر حيث كان أصدقاؤنا ينتظروننا ومعهم الخبز والجبن والتفاح وجلسنا هناك حتى المساء ثم عدنا",
    "우리는 아침에 집을 나와 강으로 갔다. 그곳에는 친구들이 빵과 치즈와 사과를 가지고 기다리고 있었다. 우리는 저녁까지 함께 앉아 이야기를 나누고 노래를 불렀다.",
    "早上我们从家里出发，沿着小路一直走到河边的草地上。\n" * 2 + "\n".join(f"朋友们带来了面包和奶酪，还有第{i}篮刚刚摘下来的新鲜苹果。" for i in range(25)),
    "\n".join(f"朝早く家を出て川まで歩くと、友だちがパンとチーズとりんごを{i}個ずつ持って待っていました。" for i in range(25)),
    "\n".join(f"ตอนเช้าเราออกจากบ้านเดินไปที่แม่น้ำเพื่อนๆรออยู่พร้อมขนมปังและแอปเปิล{i}ลูก" for i in range(25)),
    "IN THE MORNING WE LEFT THE HOUSE AND WALKED TO THE RIVER, WHERE OUR FRIENDS SAT WITH BREAD, CHEESE AND APPLES.",
    "Rano wyszliśmy z domu i poszliśmy nad rzekę, gdzie czekali już nasi przyjaciele. Przynieśli chleb, ser i jabłka, a my wzięliśmy herbatę."])
def test_clean_texts_of_any_script_and_case_are_kept(make_docs, text):
    assert rate_quality(make_docs([(1, text)])).first().kept


def test_texts_without_stop_words_are_dropped(make_docs):
    rows = [(1, " ".join(f"item{i}" for i in range(40))), (2, " ".join(str(i) for i in range(100, 140)))]
    assert not any(r.kept for r in rate_quality(make_docs(rows)).collect())


LICENSES = ["MIT License", "the MIT\n * license. Apache License, Version 2.0; permit license", "mit licenses, smit license",
            "GNU General Public License v3 or mit-licenseé mit license", "all good", "İ MİT license K", "é mit license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"]


def test_base_phrases(make_docs, odd_texts):
    rows = list(enumerate([*LICENSES, *odd_texts, "mit license " * 500]))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in scan_licenses(make_docs(rows)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (rows[r.doc_id][1] or "").translate(lower))
        at = [(i, k) for k, p in BASE_PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        places = [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({k for _, k in at}))), r
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("text,labels", [
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),  # the longer match hides the bare title
    ("SPDX-License-Identifier: MIT", "mit"), (LICENSES[-1], "mit"), ("GNU Lesser General Public License", "gpl,lgpl"), ("nothing", ""),
    ("GNU Library General Public License, version 2", "gpl,lgpl-2.0"), ("Do What The Fuck You Want To Public License", "wtfpl"),
    ("Licensed under the GPLv3", "gpl-3.0"), ("released under the GPL v2 or later", "gpl-2.0"), ("LGPL 2.1", "lgpl-2.1"), ("PSF-2.0", "python-2.0"),
    ("Licensed under Apache-2.0", "apache-2.0"), ("released under the MIT licence", "mit"), ("SPDX-License-Identifier: BSL-1.0", "bsl-1.0"),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0,mit"), ("released under MIT", "mit"),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", "classpath-exception-2.0,gpl-2.0"),
    ("the gpl, mit or bsd is a disc, permit 2.0 of the mitre", "")])
def test_signature_labels(make_docs, text, labels):
    assert scan_licenses(make_docs([(1, text)])).first().labels == labels


def test_every_license_is_found_by_its_names_only(make_docs):
    cases = []
    for label, _, title, versions in TITLES:
        name = min(matched_by(title))
        cases += [(name, label, True), (f"{name}x", label, False)]
        cases += [(text, f"{label}-{v}", True) for v in versions for text in (f"the {name}, version {v}", f"SPDX-License-Identifier: {label}-{v}")]
    for label, short in SHORT_NAMES:
        cases += [(f"distributed under the terms of the {short}", label, True), (f"the {short} is here", label, False)]
    for r in scan_licenses(make_docs([(i, text) for i, (text, _, _) in enumerate(cases)])).collect():
        text, label, wanted = cases[r.doc_id]
        assert (label in r.labels.split(",")) == wanted, (text, label, r.labels)


def test_time_follows_the_number_of_mentions(make_docs):
    """A megabyte of license lines, as in a package list."""
    n = 60_000
    row = scan_licenses(make_docs([(1, "name: MIT License\n" * n)])).first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (n, 1, 3 * n - 2, "mit")


def matched_by(pattern):
    """Every text that a pattern of groups, choices and optional parts matches."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([\w ])(\?)", pattern)
    if not part:
        return {pattern}
    group, maybe, letters, letter, _ = part.groups()
    choices = list(letters) if letters else [letter, ""] if letter else group.split("|") + [""] * bool(maybe)
    return set().union(*(matched_by(pattern[:part.start()] + c + pattern[part.end():]) for c in choices))


def test_every_match_holds_the_keywords_of_its_rule():
    for rule in signature_rules():
        texts = matched_by(rule.pattern)
        assert all(re.fullmatch(rule.pattern, t) for t in texts)
        if rule.keyword == TAG:  # the tag stands before the first of several licenses
            texts = {t for t in texts if t.split()[0] not in ("or", "and", "with")}
        assert [t for t in texts if f" {rule.keyword}" not in f" {t}" or rule.also not in t] == []


def test_mix_meets_targets(make_docs):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(1, 60)), rng.choice(["a"] * 6 + ["b", "c", "d", None])) for i in range(600)]
    rows += [(900, None, "b"), (901, "", None), (902, " ", "void")]
    docs = make_docs(rows)
    found = mix_sources(docs, weights=(3, 1, 2)).collect()
    assert sorted(found) == sorted(mix_sources(docs.repartition(7), weights=(3, 1, 2)).collect())
    source, size = {r[0]: r[2] for r in rows}, {r[0]: len((r[1] or "").split()) for r in rows}
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        s = source[r.doc_id]
        assert r["size"] == size[r.doc_id] and r.taken == r.copies * r["size"] and r.copies <= 2
        total[s], taken[s], target[s] = total[s] + r["size"], taken[s] + r.taken, r.target
    left, limit = dict(zip(sorted(total, key=lambda s: (s is None, s)), (3, 1, 2, 3, 1, 2), strict=False)), {s: 2 * n for s, n in total.items()}
    expected, budget = {}, 1.5 * sum(total.values())
    while full := [s for s in left if budget * left[s] / sum(left.values()) >= limit[s]]:
        expected |= {s: limit[s] for s in full}
        budget -= sum(limit[s] for s in full)
        for s in full:
            del left[s]
    expected |= {s: budget * w / sum(left.values()) for s, w in left.items()}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 30 for s in total)


def test_mix_prefers_quality(make_docs):
    rows = [(i, "w " * 10, "a") for i in range(2000)]
    found = mix_sources(make_docs(rows), (1,), share=0.3, quality=F.when(F.col("doc_id") < 1000, 1.0).otherwise(0.1)).collect()
    good = sum(r.copies for r in found if r.doc_id < 1000)
    assert sum(r.copies for r in found) == 600 and good > 480


def test_placement_moves_rows_only_to_the_new_shard(make_docs, odd_texts):
    rows = [*enumerate(odd_texts), (3, "again"), (None, "x"), *((i, "t") for i in range(100, 3000))]
    found = place_on_shards(make_docs(rows), even_tree(8), even_tree(9)).collect()
    assert len(found) == len(rows) and all(r.grown_shard in (r.shard, 8) for r in found)
    text = dict(enumerate(odd_texts)) | {3: None}
    assert all((r["size"], r.text_crc32) == (len(t.encode()) + 1, zlib.crc32(t.encode()))
               for r in found if r.doc_id in text and r.doc_id != 3 for t in [text[r.doc_id] or ""])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and 280 < len(s) < 460 for s in slots.values()) and len(slots) == 8


def test_placement_equals_descending_by_hand(spark, make_docs):
    """Each document's draws, made one by one and compared in plain Python."""
    tree = [Shard(0, 0, 0, 2.0), Shard(1, 0, 0), Shard(2, 0, 1), Shard(3, 1, 2, 3.0), Shard(4, 1, 2)]
    found = {r.doc_id: r.shard for r in place_on_shards(make_docs([(i, "t") for i in range(300)]), tree, tree).collect()}
    names = [f"region {r}" for r in (0, 1)] + [f"rack {s.region}.{s.rack}" for s in tree] + [f"shard {s.number}" for s in tree]
    draws = spark.range(300).select("id", *[F.xxhash64(F.lit(5), F.lit(n), "id").alias(n) for n in dict.fromkeys(names)]).collect()
    for row in draws:
        left = tree
        for name in (lambda s: f"region {s.region}", lambda s: f"rack {s.region}.{s.rack}", lambda s: f"shard {s.number}"):
            weight = defaultdict(float)
            for s in left:
                weight[name(s)] += s.weight
            best = min(weight, key=lambda n: -math.log((((row[n] % 2**64) >> 11) + 1) / 2**53) / weight[n])
            left = [s for s in left if name(s) == best]
        assert found[row.id] == left[0].number


def test_heavier_shards_take_more(make_docs):
    tree = [Shard(0, 0, 0, 1.0), Shard(1, 0, 0, 1.0), Shard(2, 1, 1, 2.0)]
    found = place_on_shards(make_docs([(i, "t") for i in range(4000)]), tree, [*tree[:2], Shard(2, 1, 1, 4.0)]).collect()
    assert abs(sum(r.shard == 2 for r in found) - 2000) < 150 and all(r.grown_shard in (r.shard, 2) for r in found)
