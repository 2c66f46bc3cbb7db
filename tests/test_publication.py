"""Published labels stay when weeks arrive, and explanations name the runner-up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelscope.config import CHANNELS, DEFAULT_CONFIG
from channelscope.functions.scaling import MinMaxFit
from channelscope.plans.cities import city_income_brackets
from channelscope.plans.competitors import competitor_sentiment_impact, weekly_pair_impacts
from channelscope.plans.consumers import consumer_channel_profile
from channelscope.plans.label_reports import label_explanation
from channelscope.plans.publication import begin_publication, publish_weeks, published_labels
from channelscope.plans.sales import weekly_channel_sales
from channelscope.plans.scores import channel_affinity, optimal_channel_label, score_rows, weekly_rows
from channelscope.session import cut_lineage
from channelscope.sources.tables import load_source

START, LATER = dt.date(2024, 7, 1), dt.date(2024, 10, 7)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    retail, cities, survey, signals = [load_source(spark, f"{data_root}/sf0.001", n) for n in ("retail_sales", "cities", "consumer_survey", "competitor_signals")]
    return [cut_lineage(t) for t in (weekly_channel_sales(retail), city_income_brackets(cities), consumer_channel_profile(survey), signals)]


def scored(weekly, brackets, profile, signals):
    return score_rows(weekly_rows(weekly, brackets, profile, channel_affinity(profile), weekly_pair_impacts(competitor_sentiment_impact(signals))))


def by_key(labels):
    return {(r.week_start, r.city_id): tuple(r)[2:] for r in labels.collect()}


def same(got, want):
    """Equal labels, and scores equal but for rounding, as the order of sums is open."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][-1] == row[-1] and got[key][:-1] == pytest.approx(row[:-1], abs=1e-9), key


def test_later_weeks_change_no_published_label(spark, inputs, scratch):
    weekly, brackets, profile, signals = inputs
    begin_publication(*inputs, scratch, START)
    base = by_key(published_labels(spark, scratch))
    early = F.col("week_start") < F.lit(START)
    same(base, by_key(optimal_channel_label(scored(weekly.filter(early), brackets, profile, signals.filter(early | F.col("week_start").isNull())))))

    publish_weeks(weekly.filter(F.col("week_start") < F.lit(LATER)), brackets, profile, signals, scratch)
    some = by_key(published_labels(spark, scratch))
    publish_weeks(*inputs, scratch)
    publish_weeks(*inputs, scratch)  # nothing new
    whole = published_labels(spark, scratch)
    every = by_key(whole)
    assert len(base) < len(some) < len(every) == weekly.count() == whole.count()
    assert all(every[k] == v for k, v in some.items()) and all(some[k] == v for k, v in base.items())


def test_all_weeks_at_once_equal_the_usual_labels(spark, inputs, scratch):
    begin_publication(*inputs, scratch, dt.date(2100, 1, 1))
    same(by_key(published_labels(spark, scratch)), by_key(optimal_channel_label(scored(*inputs))))


def test_saved_figures_scale_later_rows(spark, scratch):
    schema = "a double, b double, `c d` double"
    MinMaxFit(spark.createDataFrame([(1.0, 5.0, None), (3.0, 5.0, None), (None, None, None)], schema), ["a", "b", "c d"]).figures().write.parquet(f"{scratch}/figures")
    fit = MinMaxFit.from_figures(spark.read.parquet(f"{scratch}/figures"), ["a", "b", "c d", "new"])
    rows = fit.attach(spark.createDataFrame([(5.0, 9.0, 1.0, 1.0), (0.0, None, 1.0, 1.0)], schema + ", new double"))
    assert [tuple(r) for r in rows.select(*[fit.scaled(c) for c in fit.columns]).collect()] == [(2.0, 0.0, None, None), (-0.5, None, None, None)]


def test_explanations_name_the_second_best_channel(spark, inputs):
    rows = cut_lineage(scored(*inputs))
    got = {(r.week_start, r.city_id): r for r in label_explanation(rows).collect()}
    labelled = [r for r in rows.collect() if r.optimal_channel]
    assert len(labelled) == len(got) > 100
    for r in labelled:
        first, second = sorted((c for c in CHANNELS if r[f"combined_{c}"] is not None), key=lambda c: -r[f"combined_{c}"])[:2]
        e = got[r.week_start, r.city_id]
        assert (e.optimal_channel, e.runner_up) == (DEFAULT_CONFIG.labels[first], DEFAULT_CONFIG.labels[second])
        assert e.margin >= 0 and e.affinity_part + e.sentiment_part + e.sales_part == pytest.approx(e.margin, abs=1e-9)
        assert e.affinity_part == pytest.approx(0.24 * (r[f"affinity_{first}"] - r[f"affinity_{second}"]), abs=1e-9)
        assert e.sales_part == pytest.approx(0.3 * (r[f"{first}_sales_scaled"] - r[f"{second}_sales_scaled"]), abs=1e-9)


def test_a_single_scored_channel_has_no_runner_up(spark):
    values = {f"{n}{c}{m}": None for c in CHANNELS for n, m in (("combined_", ""), ("market_", ""), ("affinity_", ""), ("", "_sales_scaled"))}
    values |= {"combined_horeca": 1.0, "market_horeca": 1.0, "affinity_horeca": 1.0, "horeca_sales_scaled": 1.0}
    row = spark.range(1).select(F.lit(START).alias("week_start"), F.col("id").alias("city_id"), F.lit("HoReCa").alias("optimal_channel"),
                                *[F.lit(v).cast("double").alias(k) for k, v in values.items()])
    assert tuple(label_explanation(row).first()) == (START, 0, "HoReCa", None, None, None, None, None)
