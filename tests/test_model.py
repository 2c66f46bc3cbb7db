"""The channel model: label texts out, save/load round trip, rejected incomplete input."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.plans import model as channel_model
from channelscope.plans.model import (ChannelModel, compare_models, feature_importance, feature_schema, forecast_channels, forecast_examples,
                                      holdout_metrics, save_model, train_channel_model)
from channelscope.schemas import FEATURE_TABLE_SCHEMA

LABELS = ["E-commerce_Channel", "General_Trade", "HoReCa", "Modern_Trade", "Q_Commerce"]


@pytest.fixture(scope="module")
def features(spark):
    """Made-up weekly city rows whose label follows the largest market score; some
    features are null and some categories are rare."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        row = {}
        for f in FEATURE_TABLE_SCHEMA.fields:
            name, kind = f.name, f.dataType.simpleString()
            if name == "week_start":
                row[name] = dt.date(2024, 1, 1) + dt.timedelta(days=7 * (i % 40))
            elif name == "city_id":
                row[name] = i // 40
            elif kind == "string":
                row[name] = rng.choice(["Tier 1", "Tier 2", None]) if name != "city_name" else f"city {i // 40}"
            elif kind == "bigint":
                row[name] = rng.randint(0, 50)
            else:
                row[name] = None if rng.random() < 0.05 else rng.random()
        markets = [row[f"market_{c}"] or 0.0 for c in ("ecommerce", "general_trade", "horeca", "modern_trade", "qcommerce")]
        row["optimal_channel"] = LABELS[markets.index(max(markets))]
        rows.append(row)
    return spark.createDataFrame(rows, FEATURE_TABLE_SCHEMA)


def test_train_save_load_and_predict(spark, features, scratch):
    model, test = train_channel_model(features, params={"maxIter": 5})
    metrics = {r.metric: r.value for r in holdout_metrics(test).collect()}
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
    assert {"accuracy", "f1_score"} <= set(metrics)
    majority = test.groupBy("optimal_channel").count().agg(F.max("count")).first()[0] / test.count()
    assert metrics["accuracy"] > majority

    save_model(model, f"{scratch}/model")
    loaded = ChannelModel.load(spark.newSession(), f"{scratch}/model")
    before = ChannelModel(model, loaded.schema).predict(features).withColumnRenamed("predicted_channel", "before")
    after = loaded.predict(features.repartition(7)).withColumnRenamed("predicted_channel", "after")
    joined = before.join(after, ["week_start", "city_id"]).collect()
    assert len(joined) == features.count()
    assert all(r.before == r.after and r.before in LABELS for r in joined)

    all_null = features.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("week_start", "city_id")
                                          else F.col(f.name) for f in FEATURE_TABLE_SCHEMA.fields])
    assert loaded.predict(all_null).first().predicted_channel in LABELS
    with pytest.raises(ValueError, match="lacks feature columns"):
        loaded.predict(features.drop("median_income"))


def test_tasks_of_a_fit_follow_the_number_of_rows(features, monkeypatch):
    monkeypatch.setattr(channel_model, "build_pipeline", lambda *_: SimpleNamespace(fit=lambda rows: rows))
    tasks = lambda rows: rows.rdd.glom().map(len).collect()
    assert tasks(channel_model.fit_trees(features.repartition(40), feature_schema(), None)) == [600]
    monkeypatch.setattr(channel_model, "FIT_ROWS", 250)
    several = tasks(channel_model.fit_trees(features.repartition(40), feature_schema(), None))
    assert len(several) == 3 and sum(several) == 600 and max(several) < 300


def test_one_feature_table_serves_training_comparison_and_round_trip(spark, features, scratch, monkeypatch):
    built = []
    monkeypatch.setattr(jobs, "feature_table", lambda *_, **__: built.append(1) or features)
    monkeypatch.setitem(channel_model.TREE_PARAMS, "maxIter", 2)
    new, old = f"{scratch}/new", f"{scratch}/old"
    table, ((model, metrics), _) = jobs.train_and_save(spark, "", {new: None, old: dt.date(2024, 4, 1)})
    got = {r.role: r for r in jobs.saved_model_comparison_job(spark, "", f"{new}/model", f"{old}/model", table=table).collect()}
    assert got["candidate"].accuracy == metrics.filter("metric = 'accuracy'").first().value
    assert got["candidate"].test_rows == got["champion"].test_rows and got["candidate"].deployed != got["champion"].deployed
    pairs = jobs.model_round_trip_job(spark, "", model, table=table).collect()
    assert len(pairs) == 600 and all(r.before == r.after and r.before in LABELS for r in pairs)
    assert len(built) == 1


def test_importance_sums_to_one_and_tells_what_matters(features):
    model = ChannelModel(train_channel_model(features, params={"maxIter": 3})[0], feature_schema())
    weight = {r.feature: r.importance for r in feature_importance(model).collect()}
    assert set(weight) == set(feature_schema().fieldNames()) and sum(weight.values()) == pytest.approx(1) and min(weight.values()) >= 0
    before = {(r.week_start, r.city_id): r.predicted_channel for r in model.predict(features).collect()}

    def moved(name):
        fixed = features.withColumn(name, F.lit(None).cast(features.schema[name].dataType))
        return sum(r.predicted_channel != before[r.week_start, r.city_id] for r in model.predict(fixed).collect())

    assert moved(max(weight, key=weight.get)) > moved(min(weight, key=weight.get))


def test_the_candidate_needs_a_strictly_higher_accuracy(spark):
    rows = [(role, "a", guess) for role, guesses in (("candidate", "aab"), ("champion", "abb")) for guess in guesses]
    got = {r.role: r for r in compare_models(spark.createDataFrame(rows, "role string, optimal_channel string, predicted_channel string")).collect()}
    assert got["candidate"].deployed and not got["champion"].deployed and got["champion"].accuracy == pytest.approx(1 / 3)
    tied = compare_models(spark.createDataFrame(rows[:3] + [("champion", "a", g) for g in "aba"], "role string, optimal_channel string, predicted_channel string"))
    assert {r.role: (r.test_rows, r.deployed) for r in tied.collect()} == {"candidate": (3, False), "champion": (3, True)}


def test_forecasts_use_nothing_from_later_weeks(features):
    start = dt.date(2024, 9, 2)
    cut = features.filter(F.col("week_start") < F.lit(start))
    late = F.col("week_start") > F.lit(start)
    same = lambda rows: {tuple(r) for r in forecast_examples(rows).drop("optimal_channel").filter(~late).collect()}
    assert same(features) == same(cut)
    _, rows = forecast_channels(features, start, {"maxIter": 2, "maxDepth": 3})
    got = rows.collect()
    assert min(r.week_start for r in got) == start and all(r.predicted_channel in LABELS for r in got)
    last = features.agg(F.max("week_start")).first()[0]
    assert {r.actual_channel for r in got if r.week_start > last} == {None}
