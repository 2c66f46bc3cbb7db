"""Relational building blocks over DataFrames: dedup, ranking, pivots, joins, medians, merges."""

from channelscope.operators.dedup import distinct_by_key, latest_per_key
from channelscope.operators.pivots import conditional_sums
from channelscope.operators.joins import join_metrics, left_join
from channelscope.operators.median import exact_median

__all__ = [
    "distinct_by_key", "latest_per_key",
    "conditional_sums", "join_metrics", "left_join", "exact_median",
]
