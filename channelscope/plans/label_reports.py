"""Reports that judge the optimal-channel labels: by what was known, by the weights behind them and by later sales."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.functions.columns import row_argmax, weighted_sum_sql
from channelscope.operators.dedup import distinct_by_key
from channelscope.schemas import SOURCE_SCHEMAS

# When a row of each source became known.
ARRIVAL_COLUMNS = {"retail_sales": "load_ts", "cities": "updated_at", "consumer_survey": "surveyed_at", "competitor_signals": "captured_at"}


def known_at(rows: DataFrame, source: str, moment: Column) -> DataFrame:
    """The rows of a source that had arrived before moment."""
    return rows.filter(F.col(ARRIVAL_COLUMNS[source]) < moment)


def label_revisions(known: DataFrame, current: DataFrame, moment: Column) -> DataFrame:
    """Labels as known at moment beside today's, for every week before it that either has.

    changed is true where they differ, also if one is missing, and false where both are.
    """
    def named(labels: DataFrame, name: str) -> DataFrame:
        return labels.select("week_start", "city_id", F.col("optimal_channel").alias(name))

    both = named(known, "known_label").join(named(current, "current_label"), ["week_start", "city_id"], "full")
    return (both.filter(F.col("week_start").cast("timestamp") < moment)
            .select("week_start", "city_id", "known_label", "current_label", (~F.col("known_label").eqNullSafe(F.col("current_label"))).alias("changed")))


def weight_sensitivity(scored: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG, market_percents: Sequence[int] = range(0, 80, 10)) -> DataFrame:
    """How many labels change, and which channels win, when weight moves between the market score and sales.

    The demographic weight stays; each percentage is the weight of the market score, and sales get the rest.  All
    weightings are scored in one pass over the scored rows, and compared with the labels under the configured weights.
    """
    shared = round(100 * (cfg.combined_market_weight + cfg.combined_sales_weight))

    def label(percent: int) -> Column:
        weights = {"market": percent / 100, "demographic": cfg.combined_demographic_weight, "sales": (shared - percent) / 100}
        return row_argmax([(c, F.expr(weighted_sum_sql([(f"market_{c}", weights["market"]), ("demographic_score", weights["demographic"]),
                                                        (f"{c}_sales_scaled", weights["sales"])]))) for c in cfg.channels])

    usual = label(round(100 * cfg.combined_market_weight))
    options = F.array(*[F.struct(F.lit(p).cast("long").alias("market_percent"), label(p).alias("label")) for p in market_percents])
    rows = scored.select(usual.alias("usual"), F.explode(options).alias("option")).select("usual", "option.*")
    out = rows.groupBy("market_percent").agg(
        F.count("label").alias("labelled_rows"), F.count_if(F.col("label") != F.col("usual")).alias("changed_rows"),
        *[F.count_if(F.col("label") == c).alias(f"{c}_rows") for c in cfg.channels])
    share = F.try_divide(F.col("changed_rows").cast("double"), F.col("labelled_rows").cast("double"))
    return out.select("market_percent", "labelled_rows", "changed_rows", share.alias("changed_share"), *[f"{c}_rows" for c in cfg.channels])


def label_explanation(scored: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per labelled row the second-best channel, how far it lost, and what the lead consists of.

    affinity_part, sentiment_part and sales_part are the winner's weighted terms minus the runner-up's, and add up to
    margin: the demographic term is the same for all channels.  A negative part speaks for the runner-up.  All are null
    where only one channel has a score.
    """
    affinity = cfg.combined_market_weight * cfg.market_affinity_weight
    terms = {"margin": "combined_{c}", "affinity_part": f"{affinity!r}D * affinity_{{c}}",
             "sentiment_part": f"{cfg.combined_market_weight!r}D * market_{{c}} - {affinity!r}D * affinity_{{c}}",
             "sales_part": f"{cfg.combined_sales_weight!r}D * {{c}}_sales_scaled"}
    # Sorted by score, then by the order of the channels, which breaks ties as the label does.
    channels = [F.struct(F.expr(terms["margin"].format(c=c)).alias("margin"), F.lit(-i).alias("place"), F.lit(cfg.labels[c]).alias("label"),
                         *[F.expr(t.format(c=c)).alias(n) for n, t in terms.items() if n != "margin"]) for i, c in enumerate(cfg.channels)]
    ranked = F.sort_array(F.filter(F.array(*channels), lambda x: x["margin"].isNotNull()), asc=False)
    rows = scored.filter("optimal_channel is not null").select("week_start", "city_id", "optimal_channel", ranked.alias("ranked"))
    first, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    return rows.select("week_start", "city_id", "optimal_channel", second["label"].alias("runner_up"), *[(first[n] - second[n]).alias(n) for n in terms])


def sales_payoff(labels: DataFrame, weekly: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per label: how often its channel sells best a week later, and how often last week's best seller does.

    Only labelled weeks whose city has sales exactly seven days later count.  Equal sales share the first place.  sales_share
    is the labelled channel's part of all sales of the following weeks.
    """
    sales = [f"{c}_sales" for c in cfg.channels]
    now = weekly.select("week_start", "city_id", row_argmax([(c, f"{c}_sales") for c in cfg.channels]).alias("naive"))
    later = weekly.select(F.date_sub("week_start", 7).alias("week_start"), "city_id", *sales)
    cases = labels.filter("optimal_channel is not null").select("week_start", "city_id", "optimal_channel").join(later, ["week_start", "city_id"]).join(now, ["week_start", "city_id"], "left")

    def sold(names: dict[str, str], chosen: str) -> Column:
        return F.coalesce(*[F.when(F.col(chosen) == name, F.col(f"{c}_sales")) for c, name in names.items()])

    best = F.greatest(*sales)
    own, naive = sold({c: cfg.labels[c] for c in cfg.channels}, "optimal_channel"), sold({c: c for c in cfg.channels}, "naive")
    judged = cases.select("optimal_channel", own.alias("own"), F.expr(" + ".join(sales)).alias("total"), (own >= best).alias("hit"), (naive >= best).alias("naive_hit"))
    return judged.groupBy("optimal_channel").agg(
        F.count("*").alias("cases"), (F.count_if("hit") / F.count("*")).alias("hit_rate"), (F.count_if("naive_hit") / F.count("*")).alias("naive_hit_rate"),
        F.try_divide(F.sum("own"), F.sum("total")).alias("sales_share"))


def outcome_backfill(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Logged predictions, each once, with missing outcomes filled from the labels of their week and city.

    Stored outcomes never change.  outcome is logged, computed or open, by where actual_channel comes from.
    """
    known = labels.select("week_start", "city_id", F.col("optimal_channel").alias("label"))
    rows = distinct_by_key(predictions, "prediction_id").join(known, ["week_start", "city_id"], "left")
    outcome = F.when(F.col("actual_channel").isNotNull(), "logged").when(F.col("label").isNotNull(), "computed").otherwise("open")
    columns = [F.coalesce("actual_channel", "label").alias(c) if c == "actual_channel" else F.col(c) for c in SOURCE_SCHEMAS["prediction_log"].fieldNames()]
    return rows.select(*columns, outcome.alias("outcome"))
