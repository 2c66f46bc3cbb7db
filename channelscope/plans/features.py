"""The weekly city feature table and the reports built on its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.plans.cities import city_income_brackets
from channelscope.plans.competitors import competitor_sentiment_impact, weekly_pair_impacts
from channelscope.plans.consumers import consumer_channel_profile
from channelscope.plans.external import latest_market_factors
from channelscope.plans.sales import weekly_channel_sales
from channelscope.plans.scores import channel_affinity, score_rows, weekly_rows
from channelscope.schemas import FEATURE_TABLE_SCHEMA
from channelscope.session import cut_lineage


def scored_weeks(retail: DataFrame, cities: DataFrame, survey: DataFrame, signals: DataFrame,
                 cfg: ChannelConfig = DEFAULT_CONFIG, checkpoint: bool = False) -> DataFrame:
    """Weekly city rows with every intermediate score and the optimal-channel label.

    With checkpoint=True the weekly sales table (the one reduction of the large facts), the
    deduplicated survey answers and then the scored rows are written to the shared
    checkpoint folder, so later stages,
    their scaling statistics and every consumer of the labels restart from those small
    tables rather than from the raw facts.
    """
    weekly = weekly_channel_sales(retail, cfg)
    if checkpoint:
        weekly = cut_lineage(weekly)
    profile = consumer_channel_profile(survey, cfg, checkpoint=checkpoint)
    rows = weekly_rows(
        weekly,
        city_income_brackets(cities, cfg),
        profile,
        channel_affinity(profile, cfg),
        weekly_pair_impacts(competitor_sentiment_impact(signals, cfg), cfg),
    )
    scored = score_rows(rows, cfg)
    return cut_lineage(scored) if checkpoint else scored


def channel_feature_table(scored: DataFrame, factors: DataFrame) -> DataFrame:
    """The feature table: scored weekly rows with the week's latest external factors."""
    latest = latest_market_factors(factors).drop("record_id", "recorded_at")
    joined = scored.join(latest, ["week_start", "city_id"], "left")
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in FEATURE_TABLE_SCHEMA.fields])


def city_week_coverage(scored: DataFrame, cities: DataFrame, profile: DataFrame, impact: DataFrame, factors: DataFrame) -> DataFrame:
    """Per weekly city row: which inputs it found, and whether its label is missing."""
    def present(df: DataFrame, keys: list, flag: str) -> DataFrame:
        found = df.select(*keys).dropna(subset=keys).distinct()
        return found.withColumn(flag, F.lit(True))

    rows = scored.select("week_start", "city_id", F.col("optimal_channel").isNull().alias("label_missing"))
    rows = rows.join(present(cities, ["city_id"], "has_city"), ["city_id"], "left")
    rows = rows.join(present(profile, ["city_id"], "has_survey"), ["city_id"], "left")
    rows = rows.join(present(impact, ["week_start"], "has_competitor"), ["week_start"], "left")
    rows = rows.join(present(factors, ["week_start", "city_id"], "has_factors"), ["week_start", "city_id"], "left")
    flags = ["has_city", "has_survey", "has_competitor", "has_factors"]
    return rows.select("week_start", "city_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags], "label_missing")


def optimal_channel_distribution(labels: DataFrame) -> DataFrame:
    """Per week and label (null included): cities, and share of the week's labelled cities."""
    counts = labels.groupBy("week_start", "optimal_channel").agg(F.count(F.lit(1)).alias("cities"))
    labelled = F.sum(F.when(F.col("optimal_channel").isNotNull(), F.col("cities"))).over(Window.partitionBy("week_start"))
    share = F.when(F.col("optimal_channel").isNotNull() & (labelled > 0), F.col("cities") / labelled)
    return counts.select("week_start", "optimal_channel", "cities", share.cast("double").alias("share"))


def optimal_channel_switches(labels: DataFrame) -> DataFrame:
    """Per city: labelled weeks, label changes between consecutive labelled weeks, span and last label."""
    lab = labels.filter(F.col("optimal_channel").isNotNull()).select("city_id", "week_start", "optimal_channel")
    prev = F.lag("optimal_channel").over(Window.partitionBy("city_id").orderBy("week_start"))
    lab = lab.withColumn("_switch", F.when(prev.isNotNull() & (prev != F.col("optimal_channel")), 1).otherwise(0))
    return lab.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("labelled_weeks"),
        F.sum("_switch").cast("long").alias("switches"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.max_by("optimal_channel", "week_start").alias("last_label"),
    )


def label_stability(labels: DataFrame, city_groups: DataFrame) -> DataFrame:
    """Per city tier and income bracket: how steady the weekly optimal channel is.

    city_groups holds one row per city_id with city_tier and income_bracket; labelled
    cities it lacks fall in the group where both are null.  Per city, consecutive labelled
    weeks form transitions (weeks without a label are skipped, as in the per-city switch
    report), and the group sums them over its cities.  switch_rate = switches / transitions,
    null without transitions.  top_channel is the label held in most of the group's labelled
    weeks, ties going to the first name; top_channel_share is its share of those weeks.

    Both aggregates reduce per city or per (group, channel) before any join, and the window
    holds one city's weeks, so a group holding most cities is only a partial aggregate.
    """
    groups = city_groups.select("city_id", "city_tier", "income_bracket")
    keys = ["city_tier", "income_bracket"]
    per_city = optimal_channel_switches(labels).join(groups, "city_id", "left")
    totals = per_city.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("labelled_weeks").alias("labelled_weeks"),
        F.sum(F.col("labelled_weeks") - 1).alias("transitions"),
        F.sum("switches").alias("switches"),
    )
    lab = labels.filter(F.col("optimal_channel").isNotNull()).select("city_id", "optimal_channel")
    per_channel = (lab.groupBy("city_id", "optimal_channel").agg(F.count(F.lit(1)).alias("weeks"))
                   .join(groups, "city_id", "left")
                   .groupBy(*keys, "optimal_channel").agg(F.sum("weeks").alias("weeks")))
    first = F.min(F.struct((-F.col("weeks")).alias("neg_weeks"), F.col("optimal_channel").alias("channel")))
    top = per_channel.groupBy(*keys).agg(first.alias("_top"))
    on = [totals[k].eqNullSafe(top[k]) for k in keys]
    joined = totals.join(top, on, "left")
    return joined.select(
        *[totals[k] for k in keys],
        "cities", "labelled_weeks", "transitions", "switches",
        F.when(F.col("transitions") > 0, F.col("switches") / F.col("transitions")).alias("switch_rate"),
        F.col("_top.channel").alias("top_channel"),
        (-F.col("_top.neg_weeks") / F.col("labelled_weeks")).alias("top_channel_share"),
    )


def holdout_flag(seed: int = 42, test_fraction: float = 0.2, keys=("week_start", "city_id")) -> F.Column:
    """True for test rows: the first 32 bits of md5(seed|keys) fall below test_fraction.

    Depends only on the seed and the row's key, never on partitioning, order or other rows.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    cutoff = format(int(test_fraction * 2 ** 32), "08x")
    return F.substring(F.md5(text), 1, 8) < F.lit(cutoff)


def holdout_split(features: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Labelled feature rows with is_test (about test_fraction of them, unstratified)."""
    labelled = features.filter(F.col("optimal_channel").isNotNull())
    return labelled.select("week_start", "city_id", holdout_flag(seed, test_fraction).alias("is_test"))


def label_index_map(features: DataFrame) -> DataFrame:
    """Distinct non-null labels with their index in ascending code-point order and row counts.

    The index is the label's position in the sorted label domain, which is one small
    scalar subquery over the distinct labels.
    """
    counts = features.filter(F.col("optimal_channel").isNotNull()).groupBy(F.col("optimal_channel").alias("label")).agg(
        F.count(F.lit(1)).alias("row_count"))
    domain = counts.select(F.sort_array(F.collect_list("label"))).scalar()
    return counts.select("label", (F.array_position(domain, F.col("label")) - 1).cast("long").alias("label_index"), "row_count")
