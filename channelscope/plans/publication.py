"""Channel labels that stay as published: later weeks are scored with the scaling of an earlier run.

A publication is a folder.  `scaling` holds the minimum and maximum of every scaled column over the weeks it began
with, and `labels` the published rows.  Weeks are only ever added to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.functions.scaling import MinMaxFit
from channelscope.plans.competitors import SIGNAL_MEASURES, competitor_sentiment_impact, weekly_pair_impacts
from channelscope.plans.scores import channel_affinity, optimal_channel_label, scaled_columns, score_rows, weekly_rows

KEYS = ["week_start", "city_id"]


def _scaling(spark: SparkSession, folder: str, part: str, columns) -> MinMaxFit:
    return MinMaxFit.from_figures(spark.read.parquet(f"{folder}/scaling/{part}"), columns)


def _rows(weekly: DataFrame, brackets: DataFrame, profile: DataFrame, signals: DataFrame, folder: str, cfg: ChannelConfig) -> DataFrame:
    """Weekly rows ready for scoring, their competitor impacts by the publication's scaling of signals."""
    impact = competitor_sentiment_impact(signals, cfg, _scaling(weekly.sparkSession, folder, "signals", SIGNAL_MEASURES))
    return weekly_rows(weekly, brackets, profile, channel_affinity(profile, cfg), weekly_pair_impacts(impact, cfg))


def begin_publication(weekly: DataFrame, brackets: DataFrame, profile: DataFrame, signals: DataFrame, folder: str, start: dt.date,
                      cfg: ChannelConfig = DEFAULT_CONFIG) -> None:
    """Save the scaling of the weeks before start, with the signals of those weeks or of none, and publish their labels."""
    base, known = weekly.filter(F.col("week_start") < F.lit(start)), signals.filter(F.coalesce(F.col("week_start") < F.lit(start), F.lit(True)))
    MinMaxFit(known, SIGNAL_MEASURES).figures().write.parquet(f"{folder}/scaling/signals")
    rows = _rows(base, brackets, profile, known, folder, cfg)
    MinMaxFit(rows, scaled_columns(cfg)).figures().write.parquet(f"{folder}/scaling/weeks")
    optimal_channel_label(score_rows(rows, cfg, _scaling(weekly.sparkSession, folder, "weeks", scaled_columns(cfg))), cfg).write.parquet(f"{folder}/labels")


def publish_weeks(weekly: DataFrame, brackets: DataFrame, profile: DataFrame, signals: DataFrame, folder: str,
                  cfg: ChannelConfig = DEFAULT_CONFIG) -> None:
    """Label the weekly rows that the publication lacks and append them.  Published rows stay, so a second run adds nothing."""
    spark = weekly.sparkSession
    new = weekly.join(published_labels(spark, folder).select(*KEYS), KEYS, "left_anti")
    scored = score_rows(_rows(new, brackets, profile, signals, folder, cfg), cfg, _scaling(spark, folder, "weeks", scaled_columns(cfg)))
    optimal_channel_label(scored, cfg).write.mode("append").parquet(f"{folder}/labels")


def published_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels")
