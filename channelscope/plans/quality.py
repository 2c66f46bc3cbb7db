"""Data-quality reports over the raw sources."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_link(name: str, child: DataFrame, child_keys: Sequence[str], master: DataFrame, master_keys: Sequence[str]) -> DataFrame:
    """checked_rows, orphan_rows and orphan_keys for one foreign-key link.

    The referring table is first reduced to one row per key with its row count (a
    partially aggregated hash aggregate), so only distinct keys meet the master keys.
    """
    ck = [F.col(c).alias(f"_k{i}") for i, c in enumerate(child_keys)]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_keys])
    per_key = child.filter(present).groupBy(*ck).agg(F.count(F.lit(1)).alias("_rows"))
    masters = master.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(master_keys)]).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(masters, [f"_k{i}" for i in range(len(child_keys))], "left")
    orphan = F.col("_known").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, True)).cast("long").alias("orphan_keys"),
    ).select(F.lit(name).alias("link"), "checked_rows", "orphan_rows", "orphan_keys")


def orphan_keys_report(retail: DataFrame, cities: DataFrame, products: DataFrame, survey: DataFrame,
                       factors: DataFrame, predictions: DataFrame, versions: DataFrame) -> DataFrame:
    """Foreign-key links whose key is absent from the master table, one row per link."""
    links = [
        orphan_link("retail_sales.city_id", retail, ["city_id"], cities, ["city_id"]),
        orphan_link("retail_sales.sku_id", retail, ["sku_id"], products, ["sku_id"]),
        orphan_link("consumer_survey.city_id", survey, ["city_id"], cities, ["city_id"]),
        orphan_link("market_factors.city_id", factors, ["city_id"], cities, ["city_id"]),
        orphan_link("prediction_log.city_id", predictions, ["city_id"], cities, ["city_id"]),
        orphan_link("prediction_log.model_version", predictions, ["model_name", "model_version"], versions, ["model_name", "version"]),
    ]
    return reduce(DataFrame.unionByName, links)


def duplicate_delivery(name: str, df: DataFrame) -> DataFrame:
    """stored_rows, distinct_rows, distinct_ids and versioned_ids of one table (id = first column).

    One aggregate groups identical rows (nulls equal), a second groups those by id; both
    combine map-side, so repeated deliveries shrink before each shuffle.
    """
    id_col = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy(id_col).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.count(F.when(F.col("_versions") > 1, True)).cast("long").alias("versioned_ids"),
    ).select(F.lit(name).alias("table_name"), "stored_rows", "distinct_rows", "distinct_ids", "versioned_ids")


def duplicate_delivery_report(tables: dict) -> DataFrame:
    """duplicate_delivery for each named table, in the given order."""
    return reduce(DataFrame.unionByName, [duplicate_delivery(n, df) for n, df in tables.items()])
