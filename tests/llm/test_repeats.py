import random

import numpy as np
import pytest

from tablelens.llm.repeats import find_repeats, lyndon_lengths, periodic_runs


def brute_lengths(x):
    """Longest Lyndon word at every place: the longest that is smaller than all its own ends."""
    fits = lambda w: all(w < w[k:] for k in range(1, len(w)))
    return [max(j - i for j in range(i + 1, len(x) + 1) if fits(x[i:j])) for i in range(len(x))]


def brute_runs(x):
    """Every stretch that keeps a period and can't be extended, for every period."""
    keeps = lambda w, p: all(w[t] == w[t + p] for t in range(len(w) - p))
    out = []
    for i in range(len(x)):
        for q in range(1, (len(x) - i) // 4 + 1):
            if i and x[i - 1] == x[i - 1 + q]:
                continue
            n = q
            while i + n < len(x) and x[i + n] == x[i + n - q]:
                n += 1
            if n >= max(6, 4 * q) and not any(keeps(x[i : i + n], p) for p in range(1, q)):
                out.append((i, n, q))
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(300):
        x = [rng.randrange(letters) for _ in range(rng.randint(0, 45))]
        if len(x) > 5 and rng.random() < 0.7:
            a, p = rng.randrange(len(x) - 4), rng.randint(1, 4)
            x = [w if i < a else x[a + (i - a) % p] for i, w in enumerate(x)]
        numbers = np.unique(x, return_inverse=True)[1] if x else np.zeros(0, dtype=int)
        assert lyndon_lengths(numbers.tolist()) == brute_lengths(numbers.tolist())
        assert periodic_runs(numbers) == brute_runs(x)


@pytest.mark.parametrize("x", [[0] * 100_000, [0, 1] * 50_000, list(range(500)) * 200])
def test_long_periodic_texts_are_one_run(x):
    assert periodic_runs(np.array(x)) == [(0, len(x), len(set(x)))]


def test_thue_morse_words_have_no_run():
    word = [bin(i).count("1") % 2 for i in range(4096)]
    assert periodic_runs(np.array(word)) == []


def test_texts(make_docs, odd_texts):
    texts = [*odd_texts, "so  it goes\non " + "la di " * 4 + "end", "no no no no no"]
    rows = find_repeats(make_docs([*enumerate(texts), (None, "a " * 6), (3, "x")])).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: r for r in rows if r.doc_id not in (None, 3)}
    for i, text in enumerate(texts):
        if i != 3:
            words = (text or "").encode().split()
            assert [tuple(r) for r in found[i].runs] == (brute_runs(words) if len(words) < 1000 else [])
            assert found[i].n_words == len(words)
    assert found[len(texts) - 2].collapsed == "so it goes on la di end"
    assert found[len(texts) - 1].collapsed == "no no no no no"
    assert found[0].collapsed == "" and [tuple(r) for r in next(r for r in rows if r.doc_id is None).runs] == [(0, 6, 1)]
    assert find_repeats(make_docs([(1, "a")]).limit(0)).count() == 0
