"""Channel scores and the optimal-channel label.

Scaling populations matter: affinity is fitted on the per-city survey profiles, sentiment
on raw competitor signals, and demographic, pair-impact and sales scaling on the weekly
city rows after their joins.  All statistics over the weekly rows are scalar subqueries
of one plan, which Catalyst merges into a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig, pair_column
from channelscope.functions.columns import row_argmax, row_mean_sql, sql_name, weighted_sum_sql
from channelscope.functions.scaling import MinMaxFit
from channelscope.operators.joins import left_join

BRACKET_FLAGS = ("income_low", "income_lower_middle", "income_upper_middle", "income_high")


def channel_affinity(profile: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per city: affinity_<ch> = w_s * mm(share_<ch>) + w_f * mm(frequency_<ch>), fitted on all profiles."""
    mm = MinMaxFit(profile, [f"{k}_{c}" for c in cfg.channels for k in ("share", "frequency")])
    cols = {
        f"affinity_{c}": F.expr(weighted_sum_sql([
            (mm.scaled_sql(f"share_{c}"), cfg.affinity_share_weight),
            (mm.scaled_sql(f"frequency_{c}"), cfg.affinity_frequency_weight),
        ]))
        for c in cfg.channels
    }
    return mm.attach(profile).select("city_id", *[expr.alias(name) for name, expr in cols.items()])


def weekly_rows(weekly: DataFrame, brackets: DataFrame, profile: DataFrame, affinity: DataFrame,
                pair_impacts: DataFrame) -> DataFrame:
    """Weekly city sales joined to city brackets, survey profile, affinity and weekly pair impacts.

    Every join is a left join on a unique key, so there is exactly one row per weekly row.
    """
    rows = left_join(weekly, brackets.select("city_id", "city_name", "city_tier", "income_bracket", *BRACKET_FLAGS), ["city_id"])
    rows = left_join(rows, profile, ["city_id"])
    rows = left_join(rows, affinity, ["city_id"])
    return left_join(rows, pair_impacts, ["week_start"])


def demographic_sql(mm: MinMaxFit, cfg: ChannelConfig) -> str:
    """SQL of the weighted sum of a weekly row's scaled demographic columns."""
    return weighted_sum_sql([(mm.scaled_sql(c), w) for c, w in cfg.demographic_weights.items()])


def market_sql(mm: MinMaxFit, channel: str, cfg: ChannelConfig) -> str:
    """SQL of a channel's market score: its affinity and the mean of its scaled pair impacts."""
    scaled_pairs = [mm.scaled_sql(pair_column(channel, b)) for b in cfg.brand_pairs.get(channel, ())]
    impact = row_mean_sql(scaled_pairs) if scaled_pairs else "CAST(NULL AS DOUBLE)"
    return weighted_sum_sql([(sql_name(f"affinity_{channel}"), cfg.market_affinity_weight), (impact, cfg.market_impact_weight)])


def scaled_columns(cfg: ChannelConfig = DEFAULT_CONFIG) -> list:
    """The columns of a weekly row that its scores scale."""
    return [*cfg.demographic_weights, *[pair_column(ch, b) for ch, b in cfg.pairs()], *[f"{c}_sales" for c in cfg.channels]]


def score_rows(rows: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG, scaling: MinMaxFit | None = None) -> DataFrame:
    """Add demographic_score, market_<ch>, <ch>_sales_scaled, combined_<ch> and optimal_channel.

    Without a given scaling it is fitted on `rows` themselves, so appending a week can change earlier labels.
    """
    mm = scaling or MinMaxFit(rows, scaled_columns(cfg))
    # Each score is one SQL expression, so a plan with dozens of scaled terms costs one
    # JVM call per output column to build.
    step = {"demographic_score": demographic_sql(mm, cfg)}
    for c in cfg.channels:
        step[f"market_{c}"] = market_sql(mm, c, cfg)
        step[f"{c}_sales_scaled"] = mm.scaled_sql(f"{c}_sales")
    scored = mm.attach(rows).withColumns({k: F.expr(v) for k, v in step.items()}).drop(mm.name)
    combined = {
        f"combined_{c}": F.expr(weighted_sum_sql([(sql_name(f"market_{c}"), cfg.combined_market_weight),
                                                  (sql_name("demographic_score"), cfg.combined_demographic_weight),
                                                  (sql_name(f"{c}_sales_scaled"), cfg.combined_sales_weight)]))
        for c in cfg.channels
    }
    scored = scored.withColumns(combined)
    label = row_argmax([(cfg.labels[c], F.col(f"combined_{c}")) for c in cfg.channels])
    return scored.withColumn("optimal_channel", label)


def demographic_score(weekly: DataFrame, brackets: DataFrame, profile: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Demographic score per weekly city row, scaled over those rows."""
    rows = left_join(weekly.select("week_start", "city_id"), brackets.select("city_id", *BRACKET_FLAGS), ["city_id"])
    rows = left_join(rows, profile, ["city_id"])
    mm = MinMaxFit(rows, list(cfg.demographic_weights))
    return mm.attach(rows).select("week_start", "city_id", F.expr(demographic_sql(mm, cfg)).alias("demographic_score"))


def channel_market_scores(weekly: DataFrame, affinity: DataFrame, pair_impacts: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Market score per weekly city row and channel; pair impacts are scaled over those rows."""
    rows = left_join(left_join(weekly.select("week_start", "city_id"), affinity, ["city_id"]), pair_impacts, ["week_start"])
    mm = MinMaxFit(rows, [pair_column(ch, b) for ch, b in cfg.pairs()])
    return mm.attach(rows).select("week_start", "city_id", *[F.expr(market_sql(mm, c, cfg)).alias(f"market_{c}") for c in cfg.channels])


def optimal_channel_label(scored: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    return scored.select("week_start", "city_id", *[f"combined_{c}" for c in cfg.channels], "optimal_channel")
