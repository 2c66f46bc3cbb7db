"""Ingest jobs write clean and quarantined rows in one pass."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from channelscope.operators.quarantine import write_by_reason
from channelscope.plans import competitors, consumers, sales
from channelscope.schemas import SOURCE_SCHEMAS

DAY = dt.date(2024, 1, 1)
AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def _table(spark, name, rows):
    """Made-up rows given as dicts; columns left out are null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_sales_are_split_in_one_write(spark, scratch):
    good = dict(sale_date=DAY, city_id=1, channel=" q commerce ", sales=2.0, units_sold=1, load_ts=AT)
    rows = [{**good, "sale_id": 1}, {**good, "sale_id": 2, "sale_date": None, "city_id": None}, {**good, "sale_id": 3, "city_id": None},
            {**good, "sale_id": 4, "sales": None}, {**good, "sale_id": 5, "channel": " Kiosk "}]
    clean, bad = write_by_reason(sales.retail_sales_ingest(_table(spark, "retail_sales", rows)), f"{scratch}/out")
    assert [(r.sale_id, r.channel) for r in clean.collect()] == [(1, "qcommerce")]
    assert {r.sale_id: (r.reason, r.channel) for r in bad.collect()} == {
        2: ("missing_date", " q commerce "), 3: ("missing_city", " q commerce "), 4: ("missing_amount", " q commerce "), 5: ("unknown_channel", " Kiosk ")}
    with pytest.raises(AnalysisException):
        write_by_reason(sales.retail_sales_ingest(_table(spark, "retail_sales", rows)), f"{scratch}/out")


def test_answers_and_signals_keep_stored_text_in_quarantine(spark, scratch):
    answers = [dict(response_id=1, city_id=1, customer_id=5, preferred_flavor=" Mango "), dict(response_id=2, customer_id=5, preferred_flavor=" Mango "),
               dict(response_id=3, city_id=1)]
    clean, bad = write_by_reason(consumers.consumer_survey_ingest(_table(spark, "consumer_survey", answers)), f"{scratch}/answers")
    assert [(r.response_id, r.preferred_flavor) for r in clean.collect()] == [(1, "mango")]
    assert {(r.response_id, r.reason, r.preferred_flavor) for r in bad.collect()} == {(2, "missing_city", " Mango "), (3, "missing_customer", None)}
    signals = [dict(signal_id=1, week_start=DAY, channel="HoReCa", brand=" Zed"), dict(signal_id=2, week_start=DAY + dt.timedelta(1), channel="HoReCa", brand=" Zed"),
               dict(signal_id=3, week_start=DAY, channel="HoReCa", brand=" ")]
    clean, bad = write_by_reason(competitors.competitor_signals_ingest(_table(spark, "competitor_signals", signals)), f"{scratch}/signals")
    assert [(r.signal_id, r.channel, r.brand) for r in clean.collect()] == [(1, "horeca", "zed")]
    assert {(r.signal_id, r.reason, r.brand) for r in bad.collect()} == {(2, "not_monday", " Zed"), (3, "missing_brand", " ")}


def test_all_rows_may_be_quarantined(spark, scratch):
    clean, bad = write_by_reason(sales.retail_sales_ingest(_table(spark, "retail_sales", [dict(sale_id=1)])), f"{scratch}/out")
    assert clean.count() == 0 and bad.count() == 1
