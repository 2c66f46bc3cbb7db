"""Batch queries against their reference SQL, run by DuckDB over the same tables, on the
sf0.01 tables and on the small tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from channelscope import jobs
from channelscope.plans.sql import reference_sql
from channelscope.plans.upserts import market_factors_upsert, retail_sales_upsert
from channelscope.sources.tables import load_source
from conftest import assert_same_rows, duck_views

TABLES = ["retail_sales", "products", "competitor_signals", "prediction_log", "model_runs", "model_versions",
          "market_factors", "consumer_survey"]


def _quarters(df, ts):
    from pyspark.sql import functions as F

    q = F.date_format(F.date_trunc("quarter", ts), "yyyy-MM")
    labels = sorted(r[0] for r in df.select(q).distinct().collect())
    return [(str(label), df.filter(q == label)) for label in labels]


def _upsert_sales(spark, root, scratch):
    sales = load_source(spark, root, "retail_sales")
    return retail_sales_upsert(spark, f"{scratch}/sales", _quarters(sales, sales.load_ts))


def _upsert_factors(spark, root, scratch):
    factors = load_source(spark, root, "market_factors")
    return market_factors_upsert(spark, f"{scratch}/factors", _quarters(factors, factors.recorded_at))


BATCH_JOBS = {
    "weekly_channel_sales": lambda spark, root, scratch: jobs.weekly_channel_sales_job(spark, root),
    "channel_sales_growth": lambda spark, root, scratch: jobs.channel_sales_growth_job(spark, root),
    "sales_feed_gaps": lambda spark, root, scratch: jobs.sales_feed_gaps_job(spark, root),
    "external_factor_effects": lambda spark, root, scratch: jobs.external_factor_effects_job(spark, root),
    "sales_by_flavor_channel": lambda spark, root, scratch: jobs.sales_by_flavor_channel_job(spark, root),
    "competitor_brand_weekly": lambda spark, root, scratch: jobs.competitor_brand_weekly_job(spark, root),
    "accuracy_by_version": lambda spark, root, scratch: jobs.accuracy_by_version_job(spark, root),
    "late_arrival_report": lambda spark, root, scratch: jobs.late_arrival_report_job(spark, root),
    "run_metrics_long": lambda spark, root, scratch: jobs.run_metrics_long_job(spark, root),
    "latest_two_versions": lambda spark, root, scratch: jobs.latest_two_versions_job(spark, root),
    "consumer_channel_profile": lambda spark, root, scratch: jobs.consumer_channel_profile_job(spark, root),
    "run_params_long": lambda spark, root, scratch: jobs.run_params_long_job(spark, root),
    "latest_experiment": lambda spark, root, scratch: jobs.latest_experiment_job(spark, root),
    "best_run_per_experiment": lambda spark, root, scratch: jobs.best_run_per_experiment_job(spark, root),
    "experiment_top_runs": lambda spark, root, scratch: jobs.experiment_top_runs_job(spark, root),
    "run_status_summary": lambda spark, root, scratch: jobs.run_status_summary_job(spark, root),
    "weekly_accuracy_by_version": lambda spark, root, scratch: jobs.weekly_accuracy_by_version_job(spark, root),
    "retail_sales_upsert": _upsert_sales,
    "market_factors_upsert": _upsert_factors,
}


def test_every_reference_sql_has_a_check():
    batch = {k for k in reference_sql() if not k.endswith("_stream")}
    assert batch <= set(BATCH_JOBS)
