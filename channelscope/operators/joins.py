"""Joins used by the feature job.

No join here carries a broadcast hint.  The per-city and per-week sides are aggregates
whose size Spark only knows at run time; adaptive execution measures the shuffled size and
switches to a broadcast hash join when it is under spark.sql.autoBroadcastJoinThreshold,
and keeps the sort-merge join otherwise.  That is the size check, with the fallback built in.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame


def left_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join on keys; fact rows without a match keep null attributes."""
    return fact.join(dim, list(keys), "left")


def join_metrics(frames: Sequence[DataFrame], keys: Sequence[str], suffixes=("_x", "_y")) -> DataFrame:
    """Inner-join several per-key frames; a clashing non-key column gets _x and _y."""
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        clash = (set(left.columns) & set(right.columns)) - set(keys)
        for c in clash:
            left = left.withColumnRenamed(c, c + suffixes[0])
            right = right.withColumnRenamed(c, c + suffixes[1])
        return left.join(right, list(keys), "inner")
    return reduce(step, frames)
