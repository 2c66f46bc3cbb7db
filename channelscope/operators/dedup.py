"""Keep one row per key."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_list(x) -> list:
    return [x] if isinstance(x, str) else list(x)


def latest_per_key(df: DataFrame, key, order_by: Sequence, tie_break: Sequence | None = None) -> DataFrame:
    """One row per key: the greatest by the order_by columns (descending).

    Ties on order_by fall to tie_break (descending).  Callers whose rows tie only when
    they are exact copies need no tie_break; the pick is then the same whatever the
    partitioning.  Rows with a null key form one group, as for any other value.

    Plan: one exchange on the key plus a sort; Spark turns `row_number() = 1` into a
    group limit that already drops losers before the shuffle where it can.
    """
    keys = _as_list(key)
    order = [F.col(c).desc_nulls_last() for c in _as_list(order_by)]
    order += [F.col(c).desc_nulls_last() for c in (tie_break or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def distinct_by_key(df: DataFrame, key) -> DataFrame:
    """One row per key where rows sharing a key are exact copies (a hash aggregate)."""
    return df.dropDuplicates(_as_list(key))
