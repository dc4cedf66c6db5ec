"""The corpus jobs on small made-up tables: columns, flags and the clauses users rely on."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from mandiflow.llm import queries


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with a few made-up documents, pages and vectors, odd ones among them."""
    docs = [(0, "A calm text about rivers.", "en", "s", 25), (1, None, None, None, None), (2, "", "en", "s", 0)]
    docs += [(i, "a calm text about RIVERS." if i % 2 else "Quite another story of hills, told at length.", "en", "s", 25) for i in range(3, 12)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pages = [(0, "http://WWW.example.com/en/a?x", "<nav>Menu</nav><p>Some   text</p><p>More</p>"), (1, None, None), (2, "https://a.net/fr/", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    vectors = [(i, [float((i * k) % 7 - 3) for k in (1, 2, 5)]) for i in range(60)] + [(60, None), (61, [1.0, None, 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_classifiers_without_labels(spark, folder):
    for job, flag in ((queries.toxicity, 0), (queries.quality, 1)):
        rows = job(spark, folder).collect()
        assert len(rows) == 12 and {r.predicted for r in rows} == {flag}
        assert all(r.predicted == (r.score >= 0.5) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_page_jobs(spark, folder):
    texts = {r.page_id: (r.text, r.n_chars) for r in queries.page_texts(spark, folder).collect()}
    assert texts == {0: ("Some text\nMore", 14), 1: ("", 0), 2: ("", 0)}
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert verdicts[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert verdicts[2] == ("a.net", "/fr/", "net/fr/", "block") and verdicts[1][:3] == ("", "", None)


def test_duplicates_and_shards(spark, folder):
    groups = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {i: r.component_id for i, r in groups.items()} == {0: 0, 1: 1, 2: 1} | {i: 0 if i % 2 else 4 for i in range(3, 12)}
    assert groups[1].fingerprint == "0" * 16
    shards = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in shards}[0] == 33 and {r.law for r in shards} == {"rows"}
    assert sorted(r.shard for r in shards) == sorted({r.shard for r in shards}) and {r.slot for r in shards} == {0}


def test_vector_searches(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 60").collect()}
    for job, every, k, scale in ((queries.largest_products, 20, 20, 64),):
        found = {(r[0], r[1]): (r[2], r[3]) for r in job(spark, folder).collect()}
        for q in range(0, 60, every):
            score = lambda v: int(sum(int(a * scale) * int(b * scale) for a, b in zip(rows[q], rows[v])))
            best = sorted((v for v in rows if v != q), key=lambda v: (-score(v), v))[:k]
            assert [found[q, i] for i in range(1, k + 1)] == [(v, score(v)) for v in best]
    near = queries.embedding_neighbours(spark, folder).groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("s")).collect()
    assert {r.query_id: r.n for r in near} == {0: 5, 50: 5} and all(abs(r.s - 1) < 1e-9 for r in near)


def test_token_jobs(spark, folder):
    tokens = {r.doc_id: r for r in queries.token_round_trip(spark, folder).collect()}
    assert tokens[1].n_tokens == 0 and tokens[1].ids_sha256 == tokens[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    pieces = {r.doc_id: r for r in queries.packed_sequences(spark, folder).collect()}
    assert all(pieces[i].doc_tokens == t.n_tokens + 1 for i, t in tokens.items())
    assert pieces[1].ids_crc32 == zlib.crc32((2).to_bytes(4, "little"))


def test_whitening_counts_exactly(spark, folder):
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert {r.n for r in rows} == {60} and {r.component for r in rows} == {1, 2, 3} and rows[0].identity_error < 1e-9
    x = [[int(1024 * ((i * k) % 7 - 3)) + 100000 for k in (1, 2, 5)] for i in range(60)]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: r.deviation for r in rows} == {i: sum((60 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
