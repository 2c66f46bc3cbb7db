"""Pivots over declared domains, written as conditional aggregates.

A declared domain avoids the extra job that value discovery needs, gives every declared
value a column even when it never occurs, and keeps the pivot inside one hash aggregate
with map-side partial aggregation.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.functions.columns import sql_literal as _text, sql_name


def conditional_sums(on: Column | str, values: Mapping[str, str], measure: Column | str, zero=0) -> list:
    """sum(measure) per value of `on`, one column each; a value with no rows gives zero.

    values maps category value to output column name.  With column names for `on` and
    `measure`, each output is built as one SQL expression (one JVM call).
    """
    if isinstance(on, str) and isinstance(measure, str):
        return [F.expr(f"coalesce(sum(CASE WHEN {sql_name(on)} = {_text(v)} THEN {sql_name(measure)} END), {_text(zero)})")
                .alias(name) for v, name in values.items()]
    return [F.coalesce(F.sum(F.when(on == F.lit(v), measure)), F.lit(zero)).alias(name) for v, name in values.items()]


def pair_sums(a: Column | str, b: Column | str, pairs: Iterable[tuple], measure: Column | str) -> list:
    """sum(measure) where a == x and b == y for each declared (x, y, name); null when absent."""
    if isinstance(a, str) and isinstance(b, str) and isinstance(measure, str):
        return [F.expr(f"sum(CASE WHEN {sql_name(a)} = {_text(x)} AND {sql_name(b)} = {_text(y)} "
                       f"THEN {sql_name(measure)} END)").alias(name) for x, y, name in pairs]
    return [F.sum(F.when((a == F.lit(x)) & (b == F.lit(y)), measure)).alias(name) for x, y, name in pairs]
