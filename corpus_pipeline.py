"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, source_root), works on all documents it
gets and returns those it keeps, with their columns; the last returns packed pieces.  run() applies
them in turn and writes each result, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.bag_minhash import near_duplicate_groups
from channelscope.llm.batches import document_key
from channelscope.llm.jobs import load_table, surrogate_key, tokenizer_file
from channelscope.llm.packing import pack_documents
from channelscope.llm.sentence_spans import drop_repeated_spans
from channelscope.llm.surrogates import replace_personal_data
from channelscope.llm.toxicity import fit_toxicity_model, score_toxicity
from channelscope.session import fresh_folder


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and row, which holds all other columns, so that no column meets one that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs from rows with text and row."""
    return rows.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Documents that a model fitted on the labels table scores below 0.5."""
    model = fit_toxicity_model(docs, load_table(spark, source_root, "labels"))
    return unpacked(score_toxicity(packed(docs), model, keep=("text", "row")).filter("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """One document of each near-duplicate group; of equal rows with one doc_id, or without any, one stays too."""
    gone = near_duplicate_groups(docs).filter("not kept").select("key")
    rows = packed(docs).withColumns({"key": document_key(), "content": F.xxhash64("text")})
    return unpacked(rows.join(gone, "key", "left_anti").dropDuplicates(["key", "content"]), docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Documents without passages seen before; those with nothing left go."""
    return unpacked(drop_repeated_spans(packed(docs)).filter("removed_sentences = 0 or text != ''"), docs)


def replace_private_values(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return unpacked(replace_personal_data(packed(docs), surrogate_key(spark)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_spans),
    ("personal data", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_root: str) -> DataFrame:
    """The packed sequences of the documents table below source_root."""
    folder, docs = fresh_folder(spark, "corpus"), load_table(spark, source_root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
