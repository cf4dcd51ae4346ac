import random

import pytest

from tablelens.llm import near_dedup
from tablelens.operators.components import connected_components
from tablelens.llm.near_dedup import near_duplicates
from tests.llm.conftest import prose


def brute(rows, width, percent):
    """Groups by comparing every two documents."""
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {(i, len(sets[i]), top(i), top(i) == i) for i in sets}


def edited(rng, text, share):
    return " ".join(prose(rng, 1) if rng.random() < share else w for w in text.split(" "))


@pytest.mark.parametrize("block", [768, 5])
def test_groups_equal_brute_force(spark, make_docs, odd_texts, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(7)
    texts = list(odd_texts)
    for n in (30, 200):
        base = prose(rng, n)
        texts += [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.08])) for _ in range(25)] + [base.upper()]
    rows = list(enumerate(texts, 10))
    found = near_duplicates(make_docs(rows), width=4)
    assert {tuple(r) for r in found.collect()} == brute(rows, 4, 80)


def test_rows_without_or_with_repeated_ids(make_docs):
    text = "a b c d e f g h"
    found = near_duplicates(make_docs([(None, text), (4, text), (4, text), (2, text), (9, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (0, None, True), (2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True)]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([(1, "a")]).limit(0)).count() == 0


def test_components_of_chain_star_and_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(203, 201), (201, 202), (202, 203), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys((201, 202, 203), 201)}


def test_long_words_of_a_regular_pattern_are_not_alike(make_docs):
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    found = near_duplicates(make_docs([(1, word), (2, word.translate({97: 98, 98: 97}))]), width=4)
    assert all(r.kept for r in found.collect())
