"""Column functions, scaling and the staged median on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from channelscope.config import SALES_SPELLINGS
from channelscope.functions.columns import (channel_key, exclude_dates, parse_plain_number, row_argmax, row_mean,
                                            week_start, weighted_sum)
from channelscope.functions.scaling import min_max_scale
from channelscope.operators.median import exact_median


def test_row_argmax_first_wins_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0.5), (None, 2.0, 3.0), (None, None, None), (0.2, None, 0.1)], "a double, b double, c double")
    label = row_argmax([("A", F.col("a")), ("B", F.col("b")), ("C", F.col("c"))])
    assert [r[0] for r in df.select(label).collect()] == ["A", "C", None, "A"]


def test_row_mean_skips_missing_and_weighted_sum_propagates_them(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    out = df.select(row_mean([F.col("a"), F.col("b"), F.col("c")]).alias("m"),
                    weighted_sum([(F.col("a"), 0.5), (F.col("b"), 0.5)]).alias("w")).collect()
    assert out[0].m == 2.0 and out[0].w is None
    assert out[1].m is None


def test_min_max_scale_constant_column_is_zero_and_null_stays_null(spark):
    df = spark.createDataFrame([(1, 5.0, 2.0), (2, 5.0, None), (3, 5.0, 4.0)], "id int, k double, x double")
    out = {r.id: r for r in min_max_scale(df, ["k", "x"]).collect()}
    assert [out[i].k for i in (1, 2, 3)] == [0.0, 0.0, 0.0]
    assert out[1].x == 0.0 and out[2].x is None and out[3].x == 1.0


def test_week_start_is_monday_and_excluded_dates_keep_nulls(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(14)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", week_start("d").alias("w")).collect():
        if r.d is not None:
            assert r.w.weekday() == 0 and 0 <= (r.d - r.w).days < 7
    kept = exclude_dates(df, "d", [dt.date(2024, 1, 1)]).collect()
    assert len(kept) == 14 and any(r.d is None for r in kept)


def test_channel_key_ignores_case_and_outer_space(spark):
    df = spark.createDataFrame([("  e commerce\t",), ("HORECA",), ("Modern  Trade",), (None,), ("",)], "c string")
    assert [r[0] for r in df.select(channel_key("c", SALES_SPELLINGS)).collect()] == ["ecommerce", "horeca", None, None, None]


def test_parse_plain_number_rejects_text(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("1,200",), ("12d",), ("n/a",), ("",), (None,), ("-3e2",)], "s string")
    assert [r[0] for r in df.select(parse_plain_number("s")).collect()] == [12.5, None, None, None, None, None, -300.0]


def test_exact_median_matches_statistics_median_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(f"g{i % 7}", float(rng.randint(0, 50))) for i in range(700)]
    rows += [("even", 1.0), ("even", 4.0), ("one", 9.0), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        assert got[g] == statistics.median(values), g
    assert got.get("nulls") is None


def test_quantile_bins_close_on_the_right_and_one_hot_flags(spark):
    from channelscope.functions.columns import one_hot, quantile_bins

    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 5.0, None)], "x double")
    edges = df.select(F.percentile("x", [0.0, 0.25, 0.5, 0.75, 1.0])).scalar()
    labels = ["Low", "Lower Middle", "Upper Middle", "High"]
    binned = df.select("x", quantile_bins("x", edges, labels).alias("b"))
    flags = binned.withColumns(one_hot("b", {"Low": "is_low", "High": "is_high"})).collect()
    got = {r.x: (r.b, r.is_low, r.is_high) for r in flags}
    assert got == {1.0: ("Low", True, False), 2.0: ("Low", True, False), 3.0: ("Lower Middle", False, False),
                   4.0: ("Upper Middle", False, False), 5.0: ("High", False, True), None: (None, False, False)}
