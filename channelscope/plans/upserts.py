"""Current-state tables kept from arriving batches.

A table is a folder with one partition per batch, written by Spark's own writer.  Its current rows are the
newest per key over all batches, so neither the order of batches nor a batch written twice matters.
Sales lines are keyed by sale_id, the latest load_ts winning; rows equal in both are copies of one delivery.
External factors are keyed by week and city, the latest recorded_at winning and ties going to the largest
record_id.  Both keep every column exactly as delivered.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from channelscope.operators.dedup import latest_per_key
from channelscope.schemas import SOURCE_SCHEMAS

FACTOR_COLUMNS = ("week_start", "city_id", "record_id", "avg_temp_c", "rainfall_mm", "fuel_price",
                  "consumer_confidence", "promo_intensity", "festival", "recorded_at")


def stored_rows(spark: SparkSession, path: str) -> int:
    """How many rows a batch's folder holds; 0 where there is none."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0


def store_batches(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]) -> None:
    """Write each (batch_id, rows) to its partition below root, skipping batches that are there in full.

    A batch whose writing was cut short is written again; the copies that this leaves change no current row.
    """
    for batch_id, rows in batches:
        path = f"{root.rstrip('/')}/batch={batch_id}"
        stored = stored_rows(spark, path)
        if not stored or stored < rows.count():
            rows.write.mode("append").parquet(path)


def retail_sales_upsert(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Add sales batches to the table at root; return its current rows."""
    store_batches(spark, root, batches)
    return latest_per_key(spark.read.schema(SOURCE_SCHEMAS["retail_sales"]).parquet(root), ["sale_id"], ["load_ts"]).drop("batch")


def market_factors_upsert(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Add factor revisions to the table at root; return its current rows, keyed by week and city."""
    store_batches(spark, root, batches)
    rows = spark.read.schema(SOURCE_SCHEMAS["market_factors"]).parquet(root)
    return latest_per_key(rows, ["week_start", "city_id"], ["recorded_at"], ["record_id"]).select(*FACTOR_COLUMNS)
