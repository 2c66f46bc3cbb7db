"""Runnable corpus jobs: each takes (spark, source_root), applies one operator to a whole table and returns a DataFrame.

Tokenizer files are read from the folder named by TOKENIZER_DIR, or the one given.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.bag_minhash import near_duplicate_groups
from channelscope.llm.filter_audit import audit_filters
from channelscope.llm.language_id import fit_language_model, identify_languages
from channelscope.llm.packing import pack_documents
from channelscope.llm.pieces import encode_documents
from channelscope.llm.secret_scan import FORMS, find_secrets
from channelscope.llm.sentence_spans import drop_repeated_spans
from channelscope.llm.small_world import near_duplicate_vectors
from channelscope.llm.surrogates import replace_personal_data
from channelscope.llm.threshold_search import top_inner_products
from channelscope.llm.token_counts import count_tokens
from channelscope.llm.toxicity import fit_toxicity_model, score_toxicity
from channelscope.llm.vector_blocks import one_per_id

CONTEXT_TOKENS = 1024
KEY_SETTING = "spark.channelscope.surrogateKey"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def load_table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root.rstrip('/')}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with, from the session's settings.

    Without the setting each run draws its own, so surrogates hold within a run and nobody can guess values from them.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A stable fold number of a document, from the CRC of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def top_vector_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The 20 highest inner products, over components in 64ths, for every twentieth vector against all others."""
    rows = one_per_id(load_table(spark, source_root, "embeddings"), "vec_id", "embedding")
    whole = rows.select("id", F.expr("transform(vector, x -> floor(64 * x))").alias("vector"))
    return top_inner_products(whole.filter("id % 20 = 0"), whole, k=20)


def near_duplicate_vector_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Links, component and kept vector for every embedding, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(load_table(spark, source_root, "embeddings"))


def token_count_job(spark: SparkSession, source_root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1024 tokens."""
    counts = count_tokens(load_table(spark, source_root, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The near-duplicate group of every document, its verified links, and whether it is the one to keep."""
    return near_duplicate_groups(load_table(spark, source_root, "documents")).withColumnRenamed("key", "doc_id")


def repeated_span_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document without the sentences that repeat a passage seen before."""
    return drop_repeated_spans(load_table(spark, source_root, "documents"))


def language_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The language of every document; one fold of four is held out of the fit."""
    docs = load_table(spark, source_root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def surrogate_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document with personal data and secrets replaced by keyed surrogates."""
    return replace_personal_data(load_table(spark, source_root, "documents"), surrogate_key(spark))


def toxicity_job(spark: SparkSession, source_root: str) -> DataFrame:
    """The toxicity score of every document; labels of one fold of five are held out of the fit."""
    docs, labels = load_table(spark, source_root, "documents"), load_table(spark, source_root, "labels")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_round_trip_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Digests of the piece ids of every document and of the text decoded from them."""
    coded = encode_documents(load_table(spark, source_root, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packing_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(load_table(spark, source_root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", F.expr("length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def filter_audit_job(spark: SparkSession, source_root: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return audit_filters(load_table(spark, source_root, "documents"), load_table(spark, source_root, "labels"))


def secret_scan_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of their places, and the places of all."""
    found = find_secrets(load_table(spark, source_root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    place = "x -> concat_ws(':', x.kind, x.start, x.end)"
    known = f"filter(spans, x -> x.kind in ({', '.join(repr(k) for k in FORMS)}))"
    return found.select("doc_id", *[F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in FORMS],
                        F.expr(f"sha2(array_join(transform({known}, {place}), ','), 256)").alias("base_sha256"),
                        F.expr(f"array_join(transform(spans, {place}), ',')").alias("spans"))
