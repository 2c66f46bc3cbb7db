"""Batches merged by key: newest wins, batch boundaries do not matter, replays change nothing."""

from __future__ import annotations

import datetime as dt

from channelscope.plans.upserts import market_factors_upsert, retail_sales_upsert
from channelscope.schemas import SOURCE_SCHEMAS


def _ts(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)


def _sales(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["retail_sales"])


ROWS = [
    (1, dt.date(2024, 1, 1), 10, 100, "E Commerce", 5.0, 1, _ts(1)),
    (1, dt.date(2024, 1, 1), 10, 100, "E Commerce", 5.0, 1, _ts(1)),   # exact repeat
    (2, None, None, None, None, None, None, _ts(2)),                   # all nulls but the key
    (1, dt.date(2024, 1, 2), 11, 100, " q commerce ", 7.5, 2, _ts(3)),  # correction of sale 1
    (3, dt.date(2024, 1, 3), 12, 101, "HoReCa", -2.0, -1, _ts(4)),     # a return
]


def _final(table):
    return sorted(tuple(r) for r in table.collect())


def test_batch_boundaries_and_replays_do_not_matter(spark, scratch):
    one = _final(retail_sales_upsert(spark, f"{scratch}/one", [("all", _sales(spark, ROWS))]))
    batches = [(str(i), _sales(spark, [r])) for i, r in enumerate(ROWS)]
    assert _final(retail_sales_upsert(spark, f"{scratch}/many", reversed(batches))) == one
    assert {r[0]: r[4] for r in one} == {1: " q commerce ", 2: None, 3: "HoReCa"}
    assert _final(retail_sales_upsert(spark, f"{scratch}/many", batches)) == one
    assert spark.read.parquet(f"{scratch}/many").count() == len(ROWS)  # the replay wrote nothing


def test_a_batch_cut_short_is_written_again(spark, scratch):
    _sales(spark, ROWS[:2]).write.parquet(f"{scratch}/sales/batch=1")  # what a stopped job left
    assert _final(retail_sales_upsert(spark, f"{scratch}/sales", [("1", _sales(spark, ROWS))])) == \
        _final(retail_sales_upsert(spark, f"{scratch}/whole", [("1", _sales(spark, ROWS))]))


def test_factor_ties_go_to_the_largest_record_id(spark, scratch):
    week = dt.date(2024, 1, 1)
    rows = [(k, week, 5, 20.0 + k, 1.0, 100.0, 0.5, 0.1, name, _ts(h)) for k, name, h in ((1, None, 1), (2, "Holi", 2), (3, "Diwali", 2))]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["market_factors"])
    (row,) = market_factors_upsert(spark, f"{scratch}/factors", [("b1", df.filter("record_id = 3")), ("b2", df.filter("record_id < 3"))]).collect()
    assert row.record_id == 3 and row.festival == "Diwali"
