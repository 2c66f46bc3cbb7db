"""Competitor signals: validation, weekly brand aggregates and sentiment impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig, pair_column
from channelscope.functions.columns import channel_key, clean_text, sql_name
from channelscope.functions.scaling import MinMaxFit
from channelscope.operators.dedup import distinct_by_key
from channelscope.operators.pivots import pair_sums

SIGNAL_COLUMNS = ("signal_id", "week_start", "channel", "brand", "source", "mentions_count",
                  "share_of_voice", "sentiment_score", "captured_at")
SIGNAL_MEASURES = ("sentiment_score", "mentions_count", "share_of_voice")


def unique_signals(signals: DataFrame) -> DataFrame:
    """One row per signal_id (rows sharing it are exact copies)."""
    return distinct_by_key(signals.select(*SIGNAL_COLUMNS), "signal_id")


def competitor_signals_ingest(signals: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signals with the first failing check as reason, null for valid ones.

    Checks in order: missing_week, not_monday, unknown_channel, missing_brand.  Valid rows
    carry the channel key and a trimmed, lower-cased brand.
    """
    s = unique_signals(signals)
    key = channel_key("channel", cfg.sales_spellings)
    brand = clean_text("brand")
    reason = (F.when(F.col("week_start").isNull(), F.lit("missing_week"))
              .when(F.weekday("week_start") != 0, F.lit("not_monday"))
              .when(key.isNull(), F.lit("unknown_channel"))
              .when(brand.isNull() | (brand == ""), F.lit("missing_brand")))
    return s.withColumns({"channel": F.when(reason.isNull(), key).otherwise(F.col("channel")),
                          "brand": F.when(reason.isNull(), brand).otherwise(F.col("brand")), "reason": reason})


def competitor_brand_weekly(signals: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (week_start as stored, channel key, brand): signals, mentions and mean measures."""
    s = unique_signals(signals).withColumns({"channel": channel_key("channel", cfg.sales_spellings), "brand": clean_text("brand")})
    s = s.filter(F.col("week_start").isNotNull() & F.col("channel").isNotNull() & F.col("brand").isNotNull() & (F.col("brand") != ""))
    return s.groupBy("week_start", "channel", "brand").agg(
        F.count(F.lit(1)).alias("signals"),
        F.coalesce(F.sum("mentions_count"), F.lit(0)).cast("long").alias("mentions"),
        F.avg("share_of_voice").alias("mean_share_of_voice"),
        F.avg("sentiment_score").alias("mean_sentiment"),
    )


def competitor_sentiment_impact(signals: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG, scaling: MinMaxFit | None = None) -> DataFrame:
    """Weekly impact per (week_start, channel, brand).

    A signal's impact is mm(sentiment) * (mm(mentions) + mm(share of voice)), each scaled
    over all unique signals of any week, channel or brand, or by the given scaling.  Impacts are summed per week,
    channel key and normalised brand; null impacts count as 0.
    """
    s = unique_signals(signals)
    # Copies change neither minimum nor maximum, so the fit reads the signals without a shuffle.
    mm = scaling or MinMaxFit(signals, SIGNAL_MEASURES)
    impact = mm.scaled("sentiment_score") * (mm.scaled("mentions_count") + mm.scaled("share_of_voice"))
    s = mm.attach(s).select(
        "week_start", channel_key("channel", cfg.sales_spellings).alias("channel"), clean_text("brand").alias("brand"),
        impact.alias("_impact"),
    ).filter(F.col("week_start").isNotNull() & F.col("brand").isNotNull() & F.col("channel").isNotNull())
    return s.groupBy("week_start", "channel", "brand").agg(F.coalesce(F.sum("_impact"), F.lit(0.0)).alias("impact"))


def weekly_pair_impacts(impact: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per week with impact rows: one column per scored (channel, brand) pair.

    A pair absent in a week that has other impact rows gets 0; weeks with no rows at all
    are absent, so a join leaves their pairs null.
    """
    pairs = [(ch, b, pair_column(ch, b)) for ch, b in cfg.pairs()]
    agg = impact.groupBy("week_start").agg(*pair_sums("channel", "brand", pairs, "impact"))
    return agg.select("week_start", *[F.expr(f"coalesce({sql_name(n)}, 0.0D)").alias(n) for _, _, n in pairs])
