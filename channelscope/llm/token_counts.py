"""Token counts of documents, kept in a cache by content and tokenizer version."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.batches import text_slices
from channelscope.llm.tokens import TOKEN_SLICE, load_tokenizer
from channelscope.session import fresh_folder

CACHE_SCHEMA = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file: another vocabulary never reads this one's counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()[:32]


def _stored(spark, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of docs.

    Counts are looked up in the cache folder by the SHA-256 of the text and the tokenizer's
    version.  Only distinct texts without a stored count are encoded, once each, and appended.
    Without a cache folder the run starts an empty one below the shared folder.  Text is
    normalised only in that null reads as empty, since any other change could alter its count.
    Copies meet in a partial aggregate before the shuffle, so a text that fills a third of the
    table costs one row per task.  Counts are written before they are joined back, so adaptive execution can
    split such a text's rows over many tasks.  Repeated rows and null ids each keep a row of their own.
    """
    spark = docs.sparkSession
    folder = f"{cache or fresh_folder(spark, 'token-counts')}/tokenizer={tokenizer_version(tokenizer_path)}"
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = keyed.withColumn("digest", F.unhex(F.sha2("text", 256)))
    stored, texts = _stored(spark, folder), keyed.select("digest", "text")
    if stored is not None:
        missing = keyed.select("digest").distinct().join(stored, "digest", "left_anti")
        texts = texts.join(missing, "digest", "left_semi")
    texts = texts.groupBy("digest").agg(F.first("text").alias("text"))

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for part in text_slices(batches, slice_bytes=TOKEN_SLICE):
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(tokenizer.count(part.column("text")))],
                                             ["digest", "n_tokens"])

    texts.mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(folder)
    # Two runs that append at once may both store a text; its count is the same in both.
    once = fresh_folder(spark, "token-counts-once")
    spark.read.schema(CACHE_SCHEMA).parquet(folder).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")).write.parquet(f"{once}/counts")
    counts = spark.read.parquet(f"{once}/counts")
    return (keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(counts, "digest").select("doc_id", "n_bytes", "n_tokens"))
