"""Settings are compared on rows kept apart, and releases follow their accuracy on earlier weeks."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.plans.features import holdout_flag
from channelscope.plans.model import ChannelModel
from channelscope.plans.model_selection import decide_releases

DATES = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]


def counts(**releases):
    """Made-up counts: per release (test hits, live hits) in ten rows of each period."""
    return [SimpleNamespace(release_date=DATES[int(name[1:])], period=period, is_test=is_test, n=10, hits=hits)
            for name, (test, live) in releases.items() for is_test, part in ((True, test), (False, live)) for period, hits in enumerate(part) if hits is not None]


def test_a_release_is_deployed_only_if_it_beats_the_one_in_use():
    rows = decide_releases(counts(r0=([5, 5, 5, 5], [None, 7, 3, 1]), r1=([5, 5, 9, 9], [None, None, 9, 9]), r2=([9, 9, 9, 9], [None, None, None, 8])), DATES)
    assert [r["deployed"] for r in rows] == [True, False, True]
    assert [r["champion_accuracy"] for r in rows] == [None, 0.5, 0.5]
    assert [r["candidate_accuracy"] for r in rows] == [0.5, 0.5, 0.9]
    assert [r["live_rows"] for r in rows] == [20, 20, 20]
    assert [r["live_accuracy"] for r in rows] == [12 / 20, 8 / 20, 17 / 20]
    assert [r["unchanged_accuracy"] for r in rows] == [12 / 20, 8 / 20, 6 / 20]
    assert [r["model_date"] for r in rows] == [DATES[0], DATES[0], DATES[2]]


def test_without_rows_shares_are_unknown_and_the_first_model_stays():
    rows = decide_releases([], DATES[:2])
    assert [(r["deployed"], r["live_rows"], r["live_accuracy"], r["candidate_accuracy"]) for r in rows] == [(True, 0, None, None), (False, 0, None, None)]


def test_replayed_releases_agree_with_their_saved_models(spark, data_root, scratch):
    got = jobs.model_release_replay_job(spark, f"{data_root}/sf0.001", scratch + "/out", DATES[::2], {"maxIter": 2, "maxDepth": 3}).orderBy("release_date").collect()
    table = spark.read.parquet(f"{scratch}/out/features").filter("optimal_channel is not null")
    right = F.avg((F.col("optimal_channel") == F.col("predicted_channel")).cast("int"))
    for row in got:
        model = ChannelModel.load(spark, f"{scratch}/out/candidates/{row.release_date}")
        test = model.predict(table.filter(holdout_flag() & (F.col("week_start") < F.lit(row.release_date))), ("optimal_channel",))
        assert row.candidate_accuracy == pytest.approx(test.agg(right).first()[0])
    assert got[0].deployed and got[0].champion_accuracy is None and got[0].live_accuracy == got[0].unchanged_accuracy
    used = spark.read.parquet(f"{scratch}/out/predictions")
    assert used.count() == sum(r.live_rows for r in got) == table.filter(F.col("week_start") >= F.lit(DATES[0])).count()
