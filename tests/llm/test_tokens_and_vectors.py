"""Tokens against the tokenizers library, packing laws, and vector searches against brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mandiflow.llm.bpe import decode_ids, encode_texts, load_bpe
from mandiflow.llm.neighbours import nearest_neighbours
from mandiflow.llm.packing import balance, pack_documents
from mandiflow.llm.topk import dual_tree_search, top_inner_products

# Made-up texts: letters that case folding, normalisation and white space treat in special ways.
ODD_TEXTS = [None, "", " \n", "Hello world's END", "ΑΣ Σ İ ǅ ﬁ e\u0301", "a" * 5000, "a\x1cb\x85c\xa0d\u2028e", "<|endoftext|>x<|startoftext|>",
             "中文 ไทย 👩‍👧 12३½", "'ll'd !!!---", "word " * 30_000]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "word_bpe_49k.json")


def test_encoding_equals_the_library(spark, vocabulary):
    library, own, draw = Tokenizer.from_file(vocabulary), load_bpe(vocabulary), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("aaabcdeehilnorst'. éß1中\u0301", k=draw.randint(1, 40)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in decode_ids(encode_texts(docs, vocabulary), vocabulary).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_token_once(spark, vocabulary):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["tree " * draw.randint(0, 300) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x")).coalesce(1)
    pieces = pack_documents(docs, vocabulary, end_id=2, capacity=256, group=20).collect()
    library = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(p.ids for p in own) == ids and all(p.doc_tokens == len(ids) // 4 for p in own)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert used.get(p.sequence_id, 0) == p.offset
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 256 and sum(used.values()) > 0.97 * 256 * len(used)
    assert pack_documents(docs.limit(0), vocabulary, end_id=2).count() == 0


def test_sequences_cost_about_the_same():
    draw = np.random.default_rng(0)
    pieces = balance(draw.integers(1, 900, 2000).tolist(), 4096)
    load = np.zeros(max(p[3] for p in pieces) + 1)
    for _, _, n, s, _ in pieces:
        load[s] += n + n * n / 6144
    assert load[:-1].std() < 0.02 * load.mean()


def _vectors(spark, x: np.ndarray):
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, []), (9040, [1.0, None] + [0.0] * (x.shape[1] - 2)), (9060, [float("nan")] * x.shape[1]), (9080, [1.0]),
           (9100, [float("inf")] + [0.0] * (x.shape[1] - 1)), rows[7]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))


def _check(found, scores, queries, k, exact=True) -> float:
    """Compare (query, rank, id, score) with a score matrix; the share of right ids."""
    got = {}
    for q, rank, i, s in found:
        assert np.isclose(s, scores[q, i], rtol=1e-12)
        got.setdefault(q, {})[rank] = i
    hits = []
    for q in queries:
        best = sorted((i for i in range(len(scores)) if i != q and np.isfinite(scores[q, i])), key=lambda i: (-scores[q, i], i))[:k]
        assert sorted(got[q]) == list(range(1, len(best) + 1))
        if exact:
            assert [got[q][r] for r in sorted(got[q])] == best
        hits.append(len(set(best) & set(got[q].values())) / len(best))
    assert set(got) == set(queries)
    return float(np.mean(hits))


def test_inner_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(1500, 8)) * 20 + draw.integers(0, 4, 1500)[:, None] * 30)
    x[200:700] = x[200]  # a third of the rows are one vector
    x[3] = 0
    table = _vectors(spark, x)
    found = top_inner_products(table, table.where("vec_id % 20 = 0"), 10)
    _check(map(tuple, found.collect()), x @ x.T, range(0, 1500, 20), 10)
    few = table.where("vec_id < 4")
    assert top_inner_products(few, few, 10).count() == 12
    assert top_inner_products(few.limit(0), few, 10).count() == 0


def test_trees_leave_out_far_groups():
    draw = np.random.default_rng(2)
    x = draw.integers(-3, 4, (4000, 6)) + np.repeat(draw.integers(-90, 90, (40, 6)), 100, 0).astype(float)
    place, ids, score = dual_tree_search(np.arange(4000), x, 5)(np.arange(300), x[:300], np.full(300, -np.inf))
    want = x[:300] @ x.T
    want[np.arange(300), np.arange(300)] = -np.inf
    assert np.array_equal(np.sort(score.reshape(300, 5)), np.sort(np.partition(want, -5, 1)[:, -5:]))


def test_forest_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 32)) + draw.normal(size=(10, 32))[draw.integers(0, 10, 3000)] * 0.5
    x[100:1000] = x[100]
    x[40] = 0
    table = _vectors(spark, x)
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5, block_rows=1000)
    size = np.linalg.norm(x, axis=1)
    with np.errstate(invalid="ignore"):
        cosine = x @ x.T / np.outer(size, size)
    cosine[100:1000, 100:1000] = cosine[100, 100]  # equal vectors tie exactly
    assert _check(map(tuple, found.collect()), cosine, range(0, 3000, 50), 5, exact=False) >= 0.9
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few, 5).count() == 6
    assert nearest_neighbours(few.limit(0), few, 5).count() == 0
