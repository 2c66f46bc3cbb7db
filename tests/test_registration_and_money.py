"""Small amounts survive summing, and registering twice gives consecutive versions."""

import datetime as dt

import pytest

from channelscope import jobs
from channelscope.plans.sales import weekly_channel_sales
from channelscope.schemas import SOURCE_SCHEMAS


def test_amounts_below_a_cent_add_up(spark):
    day, now = dt.date(2024, 1, 3), dt.datetime(2024, 1, 4)
    values = {"sale_date": day, "city_id": 1, "sku_id": 1, "channel": "HoReCa", "sales": 0.004, "units_sold": 1, "load_ts": now}
    names = SOURCE_SCHEMAS["retail_sales"].fieldNames()
    rows = [tuple({**values, "sale_id": k}[c] for c in names) for k in range(1000)]
    week = weekly_channel_sales(spark.createDataFrame(rows, SOURCE_SCHEMAS["retail_sales"])).collect()
    assert [(r.horeca_sales, r.horeca_units) for r in week] == [(4.0, 1000)]


def test_two_registrations_give_two_versions(spark, sf_dir, scratch):
    registry = f"{scratch}/versions"
    first, second = (jobs.best_run_registration_job(spark, sf_dir, "new-name", registry).first() for _ in range(2))
    assert (first.version, second.version) == (1, 2)
    stored = spark.read.parquet(registry)
    before = spark.read.parquet(f"{sf_dir}/model_versions.parquet")
    assert stored.schema["version_id"].dataType == before.schema["version_id"].dataType
    assert stored.count() == before.count() + 2 == stored.select("version_id").distinct().count()
