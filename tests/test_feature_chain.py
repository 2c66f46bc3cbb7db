"""The feature table over a few cities and weeks, where some inputs are missing, and the holdout split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from channelscope.plans.features import channel_feature_table, holdout_split, scored_weeks
from channelscope.schemas import SOURCE_SCHEMAS

AT = dt.datetime(2024, 3, 1)
FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 8)


def test_missing_inputs_leave_nulls_and_keep_rows(spark):
    # City 9 is not in the city table, city 3 has no survey answers, the second week has no signals, and only one week has factors.
    sold = [(week, city) for week in (FIRST, SECOND) for city in (1, 2, 3, 9)]
    tables = {
        "retail_sales": [(k, week, city, 1, "HoReCa", 10.0 * city, city, AT) for k, (week, city) in enumerate(sold)],
        "cities": [(c, f"City {c}", "S", "Tier 1", 1.0, str(100 * c), AT) for c in (1, 2, 3, 4)],
        "consumer_survey": [(k, c, k, "HoReCa", 1 + k, "High", 50.0 * c, "18-25", "mango", None, AT) for k, c in enumerate((1, 1, 2, 9))],
        "competitor_signals": [(k, FIRST, "HoReCa", "paperlane", "web", k, 0.1 * k, 0.2 * k, AT) for k in (1, 2)],
        "market_factors": [(k, FIRST, 1, float(k), None, None, None, None, None, at) for k, at in ((1, AT), (2, AT), (3, dt.datetime(2024, 2, 1)))],
    }
    frames = [spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()]
    rows = {(r.week_start, r.city_id): r for r in channel_feature_table(scored_weeks(*frames[:4]), frames[4]).collect()}
    assert sorted(rows) == sorted(sold)
    assert {c: (rows[FIRST, c].city_name, rows[FIRST, c].income_bracket) for c in (1, 2, 3, 9)} == {
        1: ("City 1", "Low"), 2: ("City 2", "Lower Middle"), 3: ("City 3", "Upper Middle"), 9: (None, None)}
    assert {c: (rows[SECOND, c].unique_customers, rows[SECOND, c].median_income) for c in (1, 2, 3, 9)} == {1: (2, 50.0), 2: (1, 100.0), 3: (None, None), 9: (1, 450.0)}
    assert {k: r.avg_temp_c for k, r in rows.items() if r.avg_temp_c is not None} == {(FIRST, 1): 2.0}
    assert {k for k, r in rows.items() if r.optimal_channel} == {(FIRST, 1), (FIRST, 2)}
    assert all(rows[SECOND, c].market_horeca is None and rows[SECOND, c].affinity_horeca is not None for c in (1, 2, 9))


def test_the_split_follows_keys_only(spark):
    rows = spark.range(2000).select(F.lit(FIRST).alias("week_start"), F.col("id").alias("city_id"), F.when(F.col("id") % 10 > 0, "HoReCa").alias("optimal_channel"))
    one, other = [{r.city_id: r.is_test for r in holdout_split(x).collect()} for x in (rows.repartition(7), rows.filter("city_id < 1000").coalesce(1))]
    assert len(one) == 1800 and 0.15 < sum(one.values()) / 1800 < 0.25
    assert other == {k: v for k, v in one.items() if k < 1000}
