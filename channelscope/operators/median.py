"""Exact grouped median with bounded memory per task.

Spark's exact `percentile` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of all rows would sit in one task's memory.  This
operator finds the same exact, interpolated median in three distributed steps:

1. A mergeable quantile sketch (`percentile_approx`, partially aggregated map-side) gives
   per group a narrow value bracket [lo, hi] around the middle ranks.
2. One pass counts, per group, the values below the bracket and collapses the values
   inside it to (value, count) pairs; everything outside the bracket folds into two
   counters during map-side aggregation, so hot groups shrink before the shuffle.
3. A running count over the few bracketed values per group locates the two middle
   ranks exactly.

If a bracket ever missed a middle rank the job fails with an error instead of returning
a wrong value; raise `accuracy` to narrow the risk (and widen memory per bracket).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", accuracy: int = 10000) -> DataFrame:
    """One row per group with at least one non-null value: keys and the exact median.

    The median is the middle value, or the mean of the two middle values for an even count.
    """
    keys = list(keys)
    margin = 4.0 / accuracy
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())

    sketch = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select(
        *keys, "_n",
        F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
        F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
        F.ceil((F.col("_n") + 1) / 2).cast("long").alias("_k2"),
    )

    # Class 0: below the bracket, 1: inside it (kept by value), 2: above it.
    cls = F.when(F.col("_v") < F.col("_lo"), 0).when(F.col("_v") > F.col("_hi"), 2).otherwise(1)
    counted = (
        vals.join(sketch, keys, "inner")
        .withColumn("_cls", cls)
        .groupBy(*keys, "_k1", "_k2", "_cls", F.when(F.col("_cls") == 1, F.col("_v")).alias("_cv"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys).orderBy("_cls", "_cv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_cum", F.sum("_c").over(w))

    def holds(k: str) -> str:
        """SQL text: this class/value row covers rank k of its group."""
        return f"(_cum >= {k} AND _cum - _c < {k})"

    h1, h2 = holds("_k1"), holds("_k2")
    picked = ranked.filter(F.expr(f"{h1} OR {h2}")).groupBy(*keys).agg(
        F.expr(f"max(CASE WHEN {h1} THEN _cls END)").alias("_c1"),
        F.expr(f"max(CASE WHEN {h2} THEN _cls END)").alias("_c2"),
        F.expr(f"max(CASE WHEN {h1} THEN _cv END)").alias("_v1"),
        F.expr(f"max(CASE WHEN {h2} THEN _cv END)").alias("_v2"),
    )
    missed = (F.col("_c1") != 1) | (F.col("_c2") != 1)
    median = (F.col("_v1") + F.col("_v2")) / F.lit(2.0)
    return picked.select(
        *keys,
        F.when(missed, F.raise_error(F.lit("median bracket missed the middle rank; raise accuracy"))).otherwise(median).alias(out),
    )
