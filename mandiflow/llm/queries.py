"""The operators of this package applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.bpe import decode_ids, encode_texts
from mandiflow.llm.collocations import mine_collocations
from mandiflow.llm.extraction import extract_main_text
from mandiflow.llm.neighbours import nearest_neighbours
from mandiflow.llm.packing import pack_documents
from mandiflow.llm.quality import fit_quality, score_quality
from mandiflow.llm.sharding import hilbert_shards
from mandiflow.llm.simhash import near_duplicates
from mandiflow.llm.topk import top_inner_products
from mandiflow.llm.toxicity import fit_toxicity, score_toxicity
from mandiflow.llm.urls import judge_urls
from mandiflow.llm.whitening import finite, fit_whitening, identity_error, usable, whiten

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").where(~held_out())


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)), score="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)), score="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product, in steps of 1/64."""
    vectors = _table(spark, data_dir, "embeddings")
    steps = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")))
    # Rounding would turn components that are not finite into numbers.
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return top_inner_products(steps.join(vectors.where(finite).select("vec_id"), "vec_id", "left_semi"),
                              vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, each document ended by token 2."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), word_vocabulary(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts along source, language and length."""
    docs = _table(spark, data_dir, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = docs.select("doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    sharded = hilbert_shards(docs, ["source", "lang", "n_chars"], shards=24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = word_vocabulary()
    tokens = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    decoded = decode_ids(tokens.select("doc_id", "ids"), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding the five nearest others by cosine."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return mine_collocations(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, in steps of 1/1024.

    ``deviation`` is the row's squared distance from the mean times the square of
    the row count, in whole numbers; null where that passes 64 bits.
    """
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 1024) + 100000).cast("long"))
    rows = usable(_table(spark, data_dir, "embeddings").where(finite("embedding")).select("vec_id", steps.alias("x")), "x")
    model = fit_whitening(rows, "x", k=8)
    n = rows.count()
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    square = lambda x, s: (x * n - s).cast("decimal(19,0)") * (x * n - s).cast("decimal(19,0)")
    squares = F.zip_with("x", F.array(*[F.lit(r.s) for r in sums]), square)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    found = whiten(rows.withColumn("deviation", deviation.try_cast("long")), "x", model)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    explained = F.array(*[F.lit(e) for e in model.explained()]) if len(model.values) else F.array(F.lit(0.0))
    return found.select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        explained[F.col("_at")].alias("explained"), F.lit(identity_error(rows, "x", model)).alias("identity_error"))
