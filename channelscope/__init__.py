"""channelscope: a PySpark engine that picks the best sales channel per city and week.

It turns raw retail sales, city master data, a consumer survey, competitor signals and
weekly market factors into a weekly per-city feature table, scores five sales channels,
labels the best one, and trains, evaluates, compares and applies multiclass models on
the result.  Every step is a DataFrame transformation that Spark plans and distributes.
"""

from channelscope.config import ChannelConfig, DEFAULT_CONFIG

__all__ = ["ChannelConfig", "DEFAULT_CONFIG"]
