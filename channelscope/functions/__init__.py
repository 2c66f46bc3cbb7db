"""Column-level functions: dates, parsing, channel keys, row-wise arithmetic, scaling."""

from channelscope.functions.columns import (
    channel_key,
    clean_text,
    exact_money,
    exclude_dates,
    parse_plain_number,
    ratio,
    row_argmax,
    row_mean,
    strip_space,
    week_start,
    weighted_sum,
)
from channelscope.functions.scaling import MinMaxFit, min_max_scale

__all__ = [
    "channel_key", "clean_text", "exact_money", "exclude_dates", "parse_plain_number", "ratio",
    "row_argmax", "row_mean", "strip_space", "week_start", "weighted_sum",
    "MinMaxFit", "min_max_scale",
]
