"""Secrets in whole texts, including credentials whose parts only tell together what they are.

Assigned passwords, access key ids and long hexadecimal strings are reported wherever they stand. A user name, a
random-looking string or an address alone is weak evidence. The parts of a text are therefore joined by place:
a weak part is reported only if what completes it stands within ``REACH`` characters in the same paragraph.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tablelens.llm.texts import map_texts

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

#: Greatest distance between the starts of two parts of one credential.
REACH = 300

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:access[_-]?key|client|account|tenant|app|key)[_-]?id|user(?:[_-]?name)?|login)"
    r"[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._+-]{3,}", re.I | re.A)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
_ENDPOINT = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:https?|ftps?|sftp|ssh|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+"
    r"|(?:host(?:name)?|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", re.I | re.A)
_PARAGRAPH = re.compile(r"\n\s*\n")

Span = tuple[int, int]


def _looks_random(token: str) -> bool:
    """Whether a string mixes digits with capital and small letters, as generated keys do and words don't."""
    digits = sum(map(str.isdigit, token))
    return digits >= 3 and not token.islower() and not token.isupper() and 3 * digits < 2 * len(token)


class _Parts:
    """Spans of one role by start, to be joined with others by place."""

    def __init__(self, spans: Iterable[Span], paragraphs: list[int]) -> None:
        self.starts = sorted(start for start, _ in spans)
        self.paragraphs = paragraphs

    def near(self, span: Span) -> bool:
        """Whether a part stands in reach of ``span`` in its paragraph; the nearest to each side decides."""
        at = bisect_left(self.starts, span[0])
        scope = bisect_left(self.paragraphs, span[0])
        return any(abs(start - span[0]) <= REACH and bisect_left(self.paragraphs, start) == scope
                   for start in self.starts[max(0, at - 1) : at + 1])


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``others``; both are free of overlaps among themselves."""
    others = sorted(others)
    ends = [end for _, end in others]
    out = []
    for start, end in spans:
        at = bisect_left(ends, start + 1)
        if at == len(others) or others[at][0] >= end:
            out.append((start, end))
    return out


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of everything reported in ``text``, by start and kind, in characters."""
    lowered = text.lower()
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if any(word in lowered for word in _ASSIGN_WORDS):
        found["assign"] = [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found["access"] = [m.span() for m in _ACCESS.finditer(text)]
    found["hex"] = [m.span() for m in _HEX.finditer(text)]
    labelled = [m.span() for m in _IDENTIFIER.finditer(text)]
    if labelled or found["access"]:
        paragraphs = [m.start() for m in _PARAGRAPH.finditer(text)]
        strong = found["assign"] + _apart(found["hex"], found["assign"])
        labelled = _apart(labelled, found["access"])
        endpoints = [m.span() for m in _ENDPOINT.finditer(text)]
        random = [m.span() for m in _RANDOM.finditer(text) if _looks_random(m[0])]
        for others in (strong, found["access"], labelled, endpoints):
            random = _apart(random, others)
        identifiers, secrets = _Parts(labelled + found["access"], paragraphs), _Parts(strong + random, paragraphs)
        found["secret"] = [s for s in random if identifiers.near(s)]
        found["identifier"] = [s for s in labelled if secrets.near(s)]
        found["endpoint"] = [s for s in endpoints if identifiers.near(s) and secrets.near(s)]
    return sorted(((start, end, kind) for kind, spans in found.items() for start, end in spans),
                  key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)``: ``(kind, start, end)`` of every secret in every row's whole text, by start and kind.

    ``assign``, ``access`` and ``hex`` are reported wherever they stand, and may overlap; ``secret`` (a random-looking
    string), ``identifier`` (a named user, client or key) and ``endpoint`` (an address) only next to what
    completes them. An endpoint needs both others. Places count characters from 0, ends excluded. NULL and empty texts have
    no spans. Rows are looked at one by one, so ids may be NULL or repeat. Other columns are not looked at.
    """

    def find(text: str) -> tuple:
        return ([{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text)],)

    return map_texts(docs, find, "spans array<struct<kind:string,start:int,end:int>>", id_col, text_col)
