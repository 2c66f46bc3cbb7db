"""Choosing between channel models: settings compared on validating rows, releases replayed over past dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.plans.evaluation import metrics_table, pair_counts
from channelscope.plans.features import holdout_flag
from channelscope.plans.model import KEYS, LABEL, ChannelModel, feature_schema, fit_label_indexer, fit_trees, labelled_rows
from channelscope.plans.runs import best_run_per_experiment, metric_value
from channelscope.schemas import SOURCE_SCHEMAS

# Names of settings in run records, and what Spark's boosted trees call them.
SPARK_NAMES = {"max_depth": "maxDepth", "learning_rate": "stepSize", "n_estimators": "maxIter", "seed": "seed"}
SETTINGS = tuple({"max_depth": depth, "learning_rate": rate, "n_estimators": 100, "seed": 42} for depth in (3, 6) for rate in (0.1, 0.3))
VALIDATION_SEED = 43
RELEASES = (dt.date(2023, 7, 3), dt.date(2024, 1, 1), dt.date(2024, 7, 1))


def tree_params(setting: dict) -> dict:
    return {SPARK_NAMES[name]: value for name, value in setting.items()}


def fit_together(spark: SparkSession, fits: Sequence[Callable[[], PipelineModel]], at_once: int = 4) -> list[PipelineModel]:
    """The models of all fits, in order.  A single fit is a chain of short jobs, so several side by side fill the cluster."""
    with ThreadPool(at_once) as pool:
        return pool.map(lambda run: run(), [inheritable_thread_target(spark)(fit) for fit in fits])


def validate_settings(features: DataFrame, settings: dict[str, dict]) -> DataFrame:
    """run_id, metric and value for every run in settings (run_id: setting).

    A fifth of the training rows, chosen by their keys and so the same for every setting, validates; the models learn
    from the others.  Held-out test rows take no part.
    """
    rows = labelled_rows(features).filter(~holdout_flag())
    indexer = fit_label_indexer(rows)
    validates = holdout_flag(VALIDATION_SEED)
    learnt, validating = indexer.transform(rows.filter(~validates)), rows.filter(validates)
    models = fit_together(features.sparkSession, [lambda s=s: fit_trees(learnt, feature_schema(), indexer, tree_params(s)) for s in settings.values()])
    scored = [ChannelModel(m, feature_schema()).predict(validating, (LABEL,)).withColumn("run_id", F.lit(run)) for run, m in zip(settings, models)]
    return metrics_table(pair_counts(reduce(DataFrame.unionByName, scored), ["run_id"], LABEL, "predicted_channel"), ["run_id"])


def experiment_runs(metrics: DataFrame, settings: dict[str, dict], name: str, started: dt.datetime, ended: dt.datetime) -> DataFrame:
    """One finished run per setting in the form of the model_runs table, under a new experiment numbered by its start."""
    params = [(run, [(k, str(v)) for k, v in setting.items()]) for run, setting in settings.items()]
    described = metrics.sparkSession.createDataFrame(params, "run_id string, params array<struct<name: string, value: string>>")
    values = metrics.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(F.col("metric").alias("name"), "value"))).alias("metrics"))
    rows = described.join(values, "run_id", "left").withColumns({
        "experiment_id": F.lit(int(started.timestamp() * 1e6)), "experiment_name": F.lit(name), "experiment_updated_at": F.lit(ended),
        "status": F.lit("FINISHED"), "start_time": F.lit(started), "end_time": F.lit(ended)})
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS["model_runs"].fields])


def compare_settings(runs: DataFrame) -> DataFrame:
    """Per run of one experiment: its setting, accuracy and f1_score, and whether it is the one that registration would pick."""
    best = best_run_per_experiment(runs).select("run_id", F.lit(True).alias("best"))
    kinds = {"max_depth": "long", "learning_rate": "double", "n_estimators": "long"}
    return runs.join(best, "run_id", "left").select(
        "run_id", *[metric_value(name, "params").cast(kind).alias(name) for name, kind in kinds.items()],
        *[metric_value(name).alias(name) for name in ("accuracy", "f1_score")], F.coalesce("best", F.lit(False)).alias("best"))


def score_releases(features: DataFrame, models: dict[dt.date, PipelineModel]) -> DataFrame:
    """What each release's model says of all test rows and of all labelled rows from its date on.

    period counts the release dates up to a row's week: 0 before the first release, 1 until the second.
    """
    period = reduce(lambda a, b: a + b, [(F.col("week_start") >= F.lit(d)).cast("int") for d in models])
    rows = labelled_rows(features).withColumns({"is_test": holdout_flag(), "period": period})
    parts = [ChannelModel(model, feature_schema()).predict(rows.filter(F.col("is_test") | (F.col("week_start") >= F.lit(date))), (*KEYS, LABEL, "is_test", "period"))
             .withColumn("release_date", F.lit(date)) for date, model in models.items()]
    return reduce(DataFrame.unionByName, parts)


def release_counts(scored: DataFrame) -> list:
    """Rows and right predictions per release, period and side of the split: a few numbers per pair of release dates."""
    return scored.groupBy("release_date", "period", "is_test").agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == F.col("predicted_channel")).alias("hits")).collect()


def decide_releases(counts: Sequence, dates: Sequence[dt.date]) -> list[dict]:
    """Go through the releases in order and deploy each candidate that beats the deployed model on earlier test rows.

    Each decision also names the model then in use (model_date) and tells how it did until the next release, beside the
    first model.  A share of no rows is None, and without test rows a later candidate is not deployed.
    """
    def share(release: dt.date, rows: Callable) -> tuple[float | None, int]:
        chosen = [c for c in counts if c.release_date == release and rows(c)]
        n = sum(c.n for c in chosen)
        return (sum(c.hits for c in chosen) / n if n else None), n

    out, current = [], None
    for i, date in enumerate(dates):
        candidate, champion = [share(d, lambda c: c.is_test and c.period <= i)[0] if d else None for d in (date, current)]
        deployed = current is None or (candidate is not None and candidate > champion)
        current = date if deployed else current
        accuracy, rows = share(current, lambda c: c.period == i + 1)
        out.append({"release_date": date, "candidate_accuracy": candidate, "champion_accuracy": champion, "deployed": deployed, "live_rows": rows,
                    "live_accuracy": accuracy, "unchanged_accuracy": share(dates[0], lambda c: c.period == i + 1)[0], "model_date": current})
    return out


DECISION_SCHEMA = ("release_date date, candidate_accuracy double, champion_accuracy double, deployed boolean, live_rows long, "
                   "live_accuracy double, unchanged_accuracy double, model_date date")
