"""Encoding, token files and packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelens.llm.elias_fano import EliasFano
from tablelens.llm.packing import CapacityTree, best_fit, pack_documents
from tablelens.llm.token_file import read_tokens, write_tokens
from tablelens.llm.tokens import encoder
from tests.llm.conftest import prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(text):
    return encoder(TOKENIZER).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB'sré. ,\n\t\r 　\u0085日²1_<|>") | st.characters(exclude_categories=["Cs"]))))
def test_pieces_encode_like_whole_texts(texts):
    assert [x.tolist() for x in encoder(TOKENIZER)(texts)] == [whole(t) for t in texts]


def test_long_words_of_a_regular_pattern_keep_their_own_ids():
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    texts = [word, word.translate({97: 98, 98: 97})]
    assert [x.tolist() for x in encoder(TOKENIZER)(texts)] == [whole(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=900))
def test_offsets_round_trip(steps):
    values = np.cumsum(steps)
    code = EliasFano.encode(values)
    assert code.decode().tolist() == values.tolist()
    assert [code[i] for i in range(0, len(values), 97)] == values[::97].tolist()


def test_offsets_need_little_space():
    code = EliasFano.encode(np.arange(0, 10_000 * 700, 700))
    assert len(code.low) + len(code.high) + len(code.samples) < 10_000 * 12 / 8


def test_token_files_round_trip(spark, make_docs, odd_texts, tmp_path):
    rows = [(5 * i - 20, t) for i, t in enumerate(odd_texts)]
    write_tokens(make_docs(rows), f"{tmp_path}/t", TOKENIZER, end_id=2)
    found, at = {r.doc_id: r for r in read_tokens(spark, f"{tmp_path}/t", with_ids=True).collect()}, 0
    for i, text in rows:
        ids = [*whole(text), 2]
        r = found.pop(i)
        assert (r.start, r.n_tokens, r.ids, r.ids_crc32) == (at, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert not found


def test_packing(make_docs, odd_texts):
    rng = random.Random(4)
    rows = [*enumerate(odd_texts), *((i, prose(rng, rng.randint(1, 40))) for i in range(100, 400))]
    docs, sequences, total = defaultdict(list), defaultdict(list), 0
    for r in pack_documents(make_docs(rows), TOKENIZER, end_id=2, capacity=128).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids, at = np.array([*whole(text), 2], "<u4"), 0
        for k, r in enumerate(sorted(docs[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (r.length == 128 or k == 0)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
        total += at
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    assert len(sequences) <= 1.03 * total / 128 + 1


def test_runs_equal_best_fit_one_by_one():
    rng = random.Random(9)
    for capacity in (7, 64, 100):
        counts = {rng.randint(1, capacity): rng.randint(1, 90) for _ in range(25)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fit = min((r for r in rooms if r >= length), default=None)
                if fit is None:
                    rooms.append(fit := capacity)
                rooms[rooms.index(fit)] -= length
        runs = best_fit(counts, capacity)
        used = defaultdict(int)
        for length, n in counts.items():
            own = [r for r in runs if r.length == length]
            for k in range(n):
                run = max((r for r in own if r.rank <= k), key=lambda r: r.rank)
                used[run.sequence + (k - run.rank) // run.each] += length
        assert sorted(used.values()) == sorted(capacity - r for r in rooms)


def test_tightest_capacity():
    tree = CapacityTree(10)
    for room in (3, 7, 10):
        tree.add(room, 1)
    assert [tree.tightest(n) for n in (1, 3, 4, 8)] == [3, 3, 7, 10]
    tree.add(10, -1)
    assert tree.tightest(8) is None


def test_empty_tables(spark, make_docs, tmp_path):
    nothing = make_docs([(1, "a")]).limit(0)
    write_tokens(nothing, f"{tmp_path}/t", TOKENIZER, end_id=2)
    assert read_tokens(spark, f"{tmp_path}/t").count() == 0
    assert pack_documents(nothing, TOKENIZER, end_id=2).count() == 0
