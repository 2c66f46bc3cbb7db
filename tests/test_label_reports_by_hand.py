"""Reports that judge labels, and flavors wanted and sold, on small hand-counted tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.config import CHANNELS
from channelscope.plans.flavors import flavor_demand_gap
from channelscope.plans.label_reports import label_revisions, outcome_backfill, sales_payoff
from channelscope.schemas import SOURCE_SCHEMAS


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def labels(spark, rows):
    return spark.createDataFrame(rows, "week_start date, city_id long, optimal_channel string")


def test_payoff_counts_the_following_week(spark):
    sales = {(0, 1): [5, 9, 0, 0, 0], (7, 1): [8, 8, 0, 0, -1], (14, 1): [0, 0, 0, 0, 0], (0, 2): [1, 1, 0, 0, 0], (14, 2): [9, 0, 0, 0, 0]}
    weekly = spark.createDataFrame([(day(d), c, *map(float, v)) for (d, c), v in sales.items()],
                                   "week_start date, city_id long, " + ", ".join(f"{c}_sales double" for c in CHANNELS))
    rows = [(day(0), 1, "E-commerce_Channel"), (day(7), 1, "HoReCa"), (day(14), 1, "HoReCa"), (day(0), 2, "E-commerce_Channel"), (day(7), 3, None)]
    got = {r.optimal_channel: tuple(r)[1:] for r in sales_payoff(labels(spark, rows), weekly).collect()}
    assert got == {"E-commerce_Channel": (1, 1.0, 1.0, pytest.approx(8 / 15)), "HoReCa": (1, 1.0, 1.0, None)}


def test_revisions_list_rows_of_either_side(spark):
    known = labels(spark, [(day(0), 1, "HoReCa"), (day(0), 2, None), (day(0), 3, "HoReCa"), (day(0), 4, None)])
    current = labels(spark, [(day(0), 1, "HoReCa"), (day(0), 3, "General_Trade"), (day(0), 4, "HoReCa"), (day(0), 5, "HoReCa"), (day(9), 1, "HoReCa")])
    got = {r.city_id: r.changed for r in label_revisions(known, current, F.lit(day(9)).cast("timestamp")).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True, 5: True}


def test_outcomes_are_filled_once_and_never_replaced(spark):
    at = dt.datetime(2024, 1, 1)
    log = [(1, "m", 1, day(0), 1, "HoReCa", "HoReCa", 0.5, at), (2, "m", 1, day(0), 2, None, None, None, at), (3, "m", 1, day(0), 3, "HoReCa", None, 0.5, at)]
    log = spark.createDataFrame(log + log[1:2], SOURCE_SCHEMAS["prediction_log"])
    known = labels(spark, [(day(0), 1, "General_Trade"), (day(0), 2, "Q_Commerce"), (day(0), 3, None)])
    done = outcome_backfill(log, known)
    assert {r.prediction_id: (r.actual_channel, r.outcome) for r in done.collect()} == {1: ("HoReCa", "logged"), 2: ("Q_Commerce", "computed"), 3: (None, "open")}
    again = outcome_backfill(done.drop("outcome"), known)
    assert done.count() == 3 and {r.prediction_id: r.actual_channel for r in again.collect()} == {1: "HoReCa", 2: "Q_Commerce", 3: None}


def test_flavor_gap_joins_both_sides(spark):
    at = dt.datetime(2024, 1, 1)
    survey = [(k, 1, k, "HoReCa", 1, "Low", 1.0, "55+", f, None, at) for k, f in enumerate([" Mango", "mango", "Guava", None])]
    survey += [survey[0], (9, 2, 9, None, None, None, None, None, "mango", None, at)]
    products = [(1, "a", "MANGO ", 1, "x", 1.0, day(0)), (2, "b", "Lime", 1, "x", 1.0, day(0)), (3, "c", None, 1, "x", 1.0, day(0))]
    retail = [(k, day(3), city, sku, "HoReCa", 1.0, units, at) for k, (city, sku, units) in enumerate([(1, 1, 6), (1, 2, 2), (1, 3, 50), (2, 1, -4), (1, 1, None)])]
    tables = [spark.createDataFrame(rows, SOURCE_SCHEMAS[n]) for n, rows in (("consumer_survey", survey), ("retail_sales", retail), ("products", products))]
    got = {(r.city_id, r.flavor): tuple(r)[2:] for r in flavor_demand_gap(*tables).collect()}
    third = pytest.approx(1 / 3)
    assert got == {(1, "mango"): (2, 6, pytest.approx(2 / 3), 0.75, pytest.approx(2 / 3 - 0.75)), (1, "guava"): (1, 0, third, 0.0, third),
                   (1, "lime"): (0, 2, 0.0, 0.25, -0.25), (2, "mango"): (1, -4, 1.0, None, None)}


def test_laws_on_stored_tables(spark, data_root):
    odd = f"{data_root}/odd"
    rows = {r.market_percent: r for r in jobs.label_weight_sensitivity_job(spark, odd).collect()}
    assert sorted(rows) == list(range(0, 80, 10)) and rows[40].changed_rows == 0 and len({r.labelled_rows for r in rows.values()}) == 1
    assert all(sum(r[f"{c}_rows"] for c in CHANNELS) == r.labelled_rows for r in rows.values()) and rows[0].changed_rows > 0
    late = jobs.label_revision_report_job(spark, odd, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert late.count() > 0 and late.filter("changed").isEmpty()
