"""Runnable jobs: each reads the raw sources below a root folder with declared schemas,
runs one plan and returns its result as a DataFrame.

Every job has the form job(spark, source_root, ...).  Jobs that persist results write
below `output_dir`, which defaults to a fresh folder under spark.checkpoint.dir.  They never
delete or replace files, so an output must not exist yet; give each run a folder of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.operators.quarantine import write_by_reason
from channelscope.plans import cities as city_plans
from channelscope.plans import competitors, consumers, evaluation, external, features, flavors, label_reports, publication, quality, runs, sales, scores
from channelscope.session import cut_lineage, fresh_folder
from channelscope.sources.csv import csv_writer, read_csv
from channelscope.sources.tables import load_csv_source, load_source, load_sources, source_tables_load


def _load(spark: SparkSession, root: str, *names: str):
    tables = load_sources(spark, root, names)
    return [tables[n] for n in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write df as parquet to path and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- sales facts

def weekly_channel_sales_job(spark: SparkSession, root: str, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    (retail,) = _load(spark, root, "retail_sales")
    return sales.weekly_channel_sales(retail, cfg)


def channel_sales_growth_job(spark, root, cfg=DEFAULT_CONFIG):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.channel_sales_growth(sales.weekly_channel_sales(retail, cfg), cfg)


def sales_feed_gaps_job(spark, root, cfg=DEFAULT_CONFIG):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.sales_feed_gaps(retail, cfg)


def channel_sales_share_job(spark, root, cfg=DEFAULT_CONFIG):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.channel_sales_share(sales.weekly_channel_sales(retail, cfg), cfg)


def top_cities_per_channel_job(spark, root, n: int = 5, cfg=DEFAULT_CONFIG):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.top_cities_per_channel(sales.weekly_channel_sales(retail, cfg), n, cfg)


def sku_weekly_sales_job(spark, root, cfg=DEFAULT_CONFIG):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.sku_weekly_sales(retail, cfg)


def city_tier_channel_mix_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, cities = _load(spark, root, "retail_sales", "cities")
    return sales.city_tier_channel_mix(retail, city_plans.city_master_ingest(cities), cfg)


def income_bracket_channel_mix_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, cities = _load(spark, root, "retail_sales", "cities")
    return sales.income_bracket_channel_mix(retail, city_plans.city_income_brackets(cities, cfg), cfg)


def sales_by_flavor_channel_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, products = _load(spark, root, "retail_sales", "products")
    return sales.sales_by_flavor_channel(retail, products, cfg)


def late_arrival_report_job(spark, root, threshold_days: int = 7):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.late_arrival_report(retail, threshold_days)


def approx_sale_value_quantiles_job(spark, root, cfg=DEFAULT_CONFIG):
    (retail,) = _load(spark, root, "retail_sales")
    return sales.approx_sale_value_quantiles(retail, cfg=cfg)


def retail_sales_ingest_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    """Write the clean current sales table and the quarantine; return the clean table."""
    (retail,) = _load(spark, root, "retail_sales")
    clean, _ = write_by_reason(sales.retail_sales_ingest(retail, cfg), output_dir or fresh_folder(spark, "retail_sales_ingest"))
    return clean


# ---------------------------------------------------------------- cities

def city_master_ingest_job(spark, root, output_dir: str | None = None):
    (cities,) = _load(spark, root, "cities")
    out = output_dir or fresh_folder(spark, "city_master")
    return write_table(city_plans.city_master_ingest(cities), f"{out}/cities")


def city_income_brackets_job(spark, root, cfg=DEFAULT_CONFIG):
    (cities,) = _load(spark, root, "cities")
    return city_plans.city_income_brackets(cities, cfg)


# ---------------------------------------------------------------- consumers

def consumer_survey_ingest_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    (survey,) = _load(spark, root, "consumer_survey")
    clean, _ = write_by_reason(consumers.consumer_survey_ingest(survey, cfg), output_dir or fresh_folder(spark, "consumer_survey_ingest"))
    return clean


def consumer_channel_profile_job(spark, root, cfg=DEFAULT_CONFIG):
    (survey,) = _load(spark, root, "consumer_survey")
    return consumers.consumer_channel_profile(survey, cfg, checkpoint=True)


def flavor_share_per_city_job(spark, root, cfg=DEFAULT_CONFIG):
    (survey,) = _load(spark, root, "consumer_survey")
    return consumers.flavor_share_per_city(survey, cfg)


def top_flavor_per_city_job(spark, root, cfg=DEFAULT_CONFIG):
    (survey,) = _load(spark, root, "consumer_survey")
    return consumers.top_flavor_per_city(survey, cfg)


def approx_distinct_customers_per_city_job(spark, root):
    (survey,) = _load(spark, root, "consumer_survey")
    return consumers.approx_distinct_customers_per_city(survey)


def approx_median_income_per_city_job(spark, root):
    (survey,) = _load(spark, root, "consumer_survey")
    return consumers.approx_median_income_per_city(survey)


def channel_affinity_job(spark, root, cfg=DEFAULT_CONFIG):
    (survey,) = _load(spark, root, "consumer_survey")
    return scores.channel_affinity(consumers.consumer_channel_profile(survey, cfg), cfg)


# ---------------------------------------------------------------- competitors and factors

def competitor_signals_ingest_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    (signals,) = _load(spark, root, "competitor_signals")
    clean, _ = write_by_reason(competitors.competitor_signals_ingest(signals, cfg), output_dir or fresh_folder(spark, "competitor_signals_ingest"))
    return clean


def competitor_brand_weekly_job(spark, root, cfg=DEFAULT_CONFIG):
    (signals,) = _load(spark, root, "competitor_signals")
    return competitors.competitor_brand_weekly(signals, cfg)


def competitor_sentiment_impact_job(spark, root, cfg=DEFAULT_CONFIG):
    (signals,) = _load(spark, root, "competitor_signals")
    return competitors.competitor_sentiment_impact(signals, cfg)


def external_factor_attach_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, factors = _load(spark, root, "retail_sales", "market_factors")
    return external.external_factor_attach(sales.weekly_channel_sales(retail, cfg), factors)


def external_factor_effects_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, factors = _load(spark, root, "retail_sales", "market_factors")
    return external.external_factor_effects(sales.weekly_channel_sales(retail, cfg), factors, cfg)


# ---------------------------------------------------------------- scores and the feature table

def scored_weeks_job(spark, root, cfg=DEFAULT_CONFIG, checkpoint: bool = False) -> DataFrame:
    retail, cities, survey, signals = _load(spark, root, "retail_sales", "cities", "consumer_survey", "competitor_signals")
    return features.scored_weeks(retail, cities, survey, signals, cfg, checkpoint)


def demographic_score_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, cities, survey = _load(spark, root, "retail_sales", "cities", "consumer_survey")
    return scores.demographic_score(cut_lineage(sales.weekly_channel_sales(retail, cfg)), city_plans.city_income_brackets(cities, cfg),
                                    consumers.consumer_channel_profile(survey, cfg, checkpoint=True), cfg)


def channel_market_scores_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, survey, signals = _load(spark, root, "retail_sales", "consumer_survey", "competitor_signals")
    affinity = scores.channel_affinity(consumers.consumer_channel_profile(survey, cfg, checkpoint=True), cfg)
    impacts = competitors.weekly_pair_impacts(competitors.competitor_sentiment_impact(signals, cfg), cfg)
    return scores.channel_market_scores(cut_lineage(sales.weekly_channel_sales(retail, cfg)), affinity, impacts, cfg)


def optimal_channel_label_job(spark, root, cfg=DEFAULT_CONFIG):
    return labels_job(spark, root, cfg)


def optimal_channel_from_csv_job(spark, root, date_format: str = "dd-MM-yyyy", missing=None, cfg=DEFAULT_CONFIG):
    """The optimal-channel labels from CSV files of the four sources, with their own date format and missing-value tokens."""
    sources = [load_csv_source(spark, root, n, date_format, missing) for n in ("retail_sales", "cities", "consumer_survey", "competitor_signals")]
    return scores.optimal_channel_label(features.scored_weeks(*sources, cfg, checkpoint=True), cfg)


def feature_table(spark, root, cfg=DEFAULT_CONFIG, checkpoint: bool = False) -> DataFrame:
    """The feature table as a lazy plan over the five raw sources."""
    (factors,) = _load(spark, root, "market_factors")
    return features.channel_feature_table(scored_weeks_job(spark, root, cfg, checkpoint), factors)


def channel_feature_table_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    """Build the feature table, write it as parquet and as CSV with a header, and return the
    parquet table."""
    out = output_dir or fresh_folder(spark, "channel_feature_table")
    table = write_table(feature_table(spark, root, cfg, checkpoint=True), f"{out}/parquet")
    csv_writer(table).csv(f"{out}/csv")
    return table


def labels_job(spark, root, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Checkpointed optimal-channel labels for jobs that build on them."""
    return scores.optimal_channel_label(scored_weeks_job(spark, root, cfg, checkpoint=True), cfg)


def optimal_channel_distribution_job(spark, root, cfg=DEFAULT_CONFIG):
    return features.optimal_channel_distribution(labels_job(spark, root, cfg))


def optimal_channel_switches_job(spark, root, cfg=DEFAULT_CONFIG):
    return features.optimal_channel_switches(labels_job(spark, root, cfg))


def label_stability_by_tier_job(spark, root, cfg=DEFAULT_CONFIG):
    (cities,) = _load(spark, root, "cities")
    brackets = city_plans.city_income_brackets(cities, cfg)
    groups = brackets.select("city_id", city_plans.normalised_tier("city_tier").alias("city_tier"), "income_bracket")
    return features.label_stability(labels_job(spark, root, cfg), groups)


def city_week_coverage_job(spark, root, cfg=DEFAULT_CONFIG):
    retail, cities, survey, signals, factors = _load(
        spark, root, "retail_sales", "cities", "consumer_survey", "competitor_signals", "market_factors")
    scored = features.scored_weeks(retail, cities, survey, signals, cfg, checkpoint=True)
    return features.city_week_coverage(scored, cities, consumers.consumer_channel_profile(survey, cfg),
                                       competitors.competitor_sentiment_impact(signals, cfg), factors)


def holdout_split_job(spark, root, cfg=DEFAULT_CONFIG):
    return features.holdout_split(feature_table(spark, root, cfg, checkpoint=True))


def label_index_map_job(spark, root, cfg=DEFAULT_CONFIG):
    return features.label_index_map(feature_table(spark, root, cfg, checkpoint=True))


# ---------------------------------------------------------------- judging the labels

LABEL_SOURCES = ("retail_sales", "cities", "consumer_survey", "competitor_signals")


def label_revision_report_job(spark, root, moment: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), cfg=DEFAULT_CONFIG):
    """Labels as they could be known at a past moment beside today's."""
    at = F.timestamp_seconds(F.lit(moment.timestamp()))
    sources = load_sources(spark, root, LABEL_SOURCES)
    known = features.scored_weeks(*[label_reports.known_at(rows, name, at) for name, rows in sources.items()], cfg, checkpoint=True)
    return label_reports.label_revisions(known, labels_job(spark, root, cfg), at)


def label_weight_sensitivity_job(spark, root, cfg=DEFAULT_CONFIG):
    return label_reports.weight_sensitivity(scored_weeks_job(spark, root, cfg, checkpoint=True), cfg)


def label_explanation_job(spark, root, cfg=DEFAULT_CONFIG):
    return label_reports.label_explanation(scored_weeks_job(spark, root, cfg, checkpoint=True), cfg)


def weekly_label_publication_job(spark, root, start: dt.date = dt.date(2024, 7, 1), output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    """Publish the labels of all weeks before start below output_dir, then add the later ones by the same scaling.

    published tells the former.  Call publication.publish_weeks with the same folder whenever new weeks arrive.
    """
    out = output_dir or fresh_folder(spark, "label_publication")
    retail, cities, survey, signals = _load(spark, root, *LABEL_SOURCES)
    inputs = (cut_lineage(sales.weekly_channel_sales(retail, cfg)), city_plans.city_income_brackets(cities, cfg),
              cut_lineage(consumers.consumer_channel_profile(survey, cfg, checkpoint=True)), signals)
    publication.begin_publication(*inputs, out, start, cfg)
    publication.publish_weeks(*inputs, out, cfg)
    return publication.published_labels(spark, out).withColumn("published", F.col("week_start") < F.lit(start))


def label_sales_payoff_job(spark, root, cfg=DEFAULT_CONFIG):
    """Judge the labels by the following week's sales; the scored rows hold the sales of their own week."""
    scored = scored_weeks_job(spark, root, cfg, checkpoint=True)
    return label_reports.sales_payoff(scored, scored, cfg)


def prediction_outcome_backfill_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    """Complete the prediction log with labels known since, write it to output_dir/prediction_log.parquet and return it with where outcomes come from."""
    out = output_dir or fresh_folder(spark, "prediction_outcomes")
    completed = write_table(label_reports.outcome_backfill(load_source(spark, root, "prediction_log"), labels_job(spark, root, cfg)), f"{out}/outcomes")
    write_table(completed.drop("outcome"), f"{out}/prediction_log.parquet")
    return completed


def flavor_demand_gap_job(spark, root, cfg=DEFAULT_CONFIG):
    return flavors.flavor_demand_gap(*_load(spark, root, "consumer_survey", "retail_sales", "products"), cfg)


# ---------------------------------------------------------------- data quality

def orphan_keys_report_job(spark, root):
    t = load_sources(spark, root, ("retail_sales", "cities", "products", "consumer_survey", "market_factors",
                                   "prediction_log", "model_versions"))
    return quality.orphan_keys_report(t["retail_sales"], t["cities"], t["products"], t["consumer_survey"],
                                      t["market_factors"], t["prediction_log"], t["model_versions"])


def duplicate_delivery_report_job(spark, root):
    names = ("retail_sales", "consumer_survey", "competitor_signals", "prediction_log")
    return quality.duplicate_delivery_report(load_sources(spark, root, names))


def source_tables_load_job(spark, root, names=None, optional=()):
    from channelscope.sources.tables import RAW_SOURCES

    return source_tables_load(spark, root, names or RAW_SOURCES, optional)


# ---------------------------------------------------------------- runs, versions, predictions

def run_metrics_long_job(spark, root):
    return runs.run_metrics_long(load_source(spark, root, "model_runs"))


def run_params_long_job(spark, root):
    return runs.run_params_long(load_source(spark, root, "model_runs"))


def latest_experiment_job(spark, root):
    return runs.latest_experiment(load_source(spark, root, "model_runs"))


def best_run_per_experiment_job(spark, root):
    return runs.best_run_per_experiment(load_source(spark, root, "model_runs"))


def experiment_top_runs_job(spark, root, n: int = 3):
    return runs.experiment_top_runs(load_source(spark, root, "model_runs"), n)


def version_lineage_job(spark, root):
    versions, model_runs = _load(spark, root, "model_versions", "model_runs")
    return runs.version_lineage(versions, model_runs)


def run_status_summary_job(spark, root):
    return runs.run_status_summary(load_source(spark, root, "model_runs"))


def latest_two_versions_job(spark, root):
    return runs.latest_two_versions(load_source(spark, root, "model_versions"))


def accuracy_by_version_job(spark, root):
    return evaluation.accuracy_by_version(load_source(spark, root, "prediction_log"))


def classification_report_by_version_job(spark, root):
    return evaluation.classification_report_by_version(load_source(spark, root, "prediction_log"))


def confusion_matrix_by_version_job(spark, root):
    return evaluation.confusion_matrix_by_version(load_source(spark, root, "prediction_log"))


def version_metrics_table_job(spark, root):
    return evaluation.version_metrics_table(load_source(spark, root, "prediction_log"))


def weekly_accuracy_by_version_job(spark, root):
    return evaluation.weekly_accuracy_by_version(load_source(spark, root, "prediction_log"))


def version_accuracy_trend_job(spark, root):
    return evaluation.version_accuracy_trend(load_source(spark, root, "prediction_log"))


def champion_challenger_promotion_job(spark, root, output_dir: str | None = None):
    """Decide promotion per model name and record the decisions; return them."""
    versions, predictions = _load(spark, root, "model_versions", "prediction_log")
    out = output_dir or fresh_folder(spark, "promotion_decisions")
    return write_table(evaluation.champion_challenger_promotion(versions, predictions), f"{out}/decisions")


def prediction_label_agreement_job(spark, root, cfg=DEFAULT_CONFIG):
    (predictions,) = _load(spark, root, "prediction_log")
    return evaluation.prediction_label_agreement(predictions, labels_job(spark, root, cfg))


def prediction_drift_job(spark, root, threshold: float = 0.2):
    return evaluation.prediction_drift(load_source(spark, root, "prediction_log"), threshold)


# ---------------------------------------------------------------- current-state tables and CSV files

def retail_sales_upsert_job(spark, batches, output_dir: str | None = None):
    """Merge (batch_id, rows) sales batches, in load_ts order, into a current sales table."""
    from channelscope.plans.upserts import retail_sales_upsert

    return retail_sales_upsert(spark, output_dir or fresh_folder(spark, "retail_sales_current"), batches)


def market_factors_upsert_job(spark, batches, output_dir: str | None = None):
    """Merge (batch_id, rows) factor batches, in recorded_at order, into the current factors."""
    from channelscope.plans.upserts import market_factors_upsert

    return market_factors_upsert(spark, output_dir or fresh_folder(spark, "market_factors_current"), batches)


def feature_table_csv_round_trip_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG):
    """Write the feature table as CSV with a header and read it back with the feature table's declared schema."""
    from channelscope.schemas import FEATURE_TABLE_SCHEMA

    out = output_dir or fresh_folder(spark, "feature_table_csv")
    csv_writer(feature_table(spark, root, cfg, checkpoint=True)).csv(out)
    back = read_csv(spark, out, FEATURE_TABLE_SCHEMA)
    return back.select("week_start", "city_id", "optimal_channel", "city_name", "festival")


def csv_encoding_fallback_read_job(spark, paths, columns=("city_id", "city_name", "state", "city_tier",
                                                          "per_capita_income", "updated_at")):
    """Read CSV files of unknown encoding (UTF-8 if valid, else ISO-8859-1) as text columns."""
    from channelscope.sources.csv import read_csv_with_fallback

    return read_csv_with_fallback(spark, paths, list(columns))


# ---------------------------------------------------------------- the channel model

def train_and_save(spark, root, ends: dict[str, dt.date | None], cfg=DEFAULT_CONFIG, run_id: str = "channel-model"):
    """Train channel models side by side on one feature table and evaluate them on the holdout.

    ends names a folder per model and the date before which its training weeks lie, None for all of them.  Returns the
    feature table, which is kept in the first folder (`features`), and per model what save_trained returns.
    """
    from channelscope.plans import model as channel_model
    from channelscope.plans.model_selection import fit_together

    table = write_table(feature_table(spark, root, cfg, checkpoint=True), f"{next(iter(ends))}/features")
    fitted = fit_together(spark, [lambda d=d: channel_model.train_channel_model(table, before=d) for d in ends.values()])
    return table, [save_trained(*model, out, run_id) for out, model in zip(ends, fitted)]


def fit_and_save(table: DataFrame, out: str, run_id: str, params: dict | None = None):
    """Train the channel model on a feature table and evaluate it on the holdout; see save_trained."""
    from channelscope.plans import model as channel_model

    return save_trained(*channel_model.train_channel_model(table, params=params), out, run_id, params)


def save_trained(trained, test: DataFrame, out: str, run_id: str, params: dict | None = None):
    """Save a trained channel model and evaluate its holdout predictions.

    Writes below out: the model with its input schema and label mapping (`model`), a run record with parameters
    and metrics (`run`), the holdout confusion counts (`confusion`) and the holdout predictions (`test_predictions`).
    Returns the trained pipeline and the metrics (metric, value).
    """
    from channelscope.plans import model as channel_model

    test = write_table(test, f"{out}/test_predictions")
    channel_model.save_model(trained, f"{out}/model")
    metrics = write_table(channel_model.holdout_metrics(test), f"{out}/metrics")
    write_table(channel_model.holdout_confusion(test), f"{out}/confusion")
    recorded = {**channel_model.TREE_PARAMS, **(params or {}), "test_fraction": 0.2, "split_seed": 42}
    write_table(channel_model.run_record(run_id, metrics, recorded), f"{out}/run")
    return trained, metrics


def channel_model_training_job(spark, root, output_dir: str | None = None, cfg=DEFAULT_CONFIG, run_id: str = "channel-model"):
    """Train, save and evaluate the channel model (see train_and_save); return its metrics."""
    return train_and_save(spark, root, {output_dir or fresh_folder(spark, "channel_model"): None}, cfg, run_id)[1][0][1]


def channel_model_tuning_job(spark, root, output_dir: str | None = None, settings=None, cfg=DEFAULT_CONFIG):
    """Try several settings of the channel model on one validating part of the training rows and keep the best.

    Writes below output_dir a record per setting in the form of model_runs (`runs`), all under one new experiment, and
    below `best` the model of the best setting, trained on all training rows, with its test metrics.  Returns
    one row per setting with its validation metrics.
    """
    from channelscope.plans import model_selection as selection

    out, started = output_dir or fresh_folder(spark, "channel_model_tuning"), dt.datetime.now(dt.timezone.utc)
    table = write_table(feature_table(spark, root, cfg, checkpoint=True), f"{out}/features")
    named = {f"tuning-{started:%Y%m%d%H%M%S%f}-{i:03d}": s for i, s in enumerate(settings or selection.SETTINGS)}
    metrics = write_table(selection.validate_settings(table, named), f"{out}/validation")
    records = write_table(selection.experiment_runs(metrics, named, "channel-model-tuning", started, dt.datetime.now(dt.timezone.utc)), f"{out}/runs")
    result = write_table(selection.compare_settings(records), f"{out}/comparison")
    best = result.filter("best").first()["run_id"]
    fit_and_save(table, f"{out}/best", best, params=selection.tree_params(named[best]))
    return result


def model_release_replay_job(spark, root, output_dir: str | None = None, dates=None, params: dict | None = None, cfg=DEFAULT_CONFIG):
    """Replay retraining, comparing and deploying the channel model at past dates.

    Writes below output_dir every candidate (`candidates/<date>`), every decision (`decisions`) and what
    the deployed models predicted while they were in use (`predictions`).  Returns one row per date.
    """
    from channelscope.plans import model as channel_model
    from channelscope.plans import model_selection as selection

    out, dates = output_dir or fresh_folder(spark, "model_releases"), sorted(set(dates or selection.RELEASES))
    table = write_table(feature_table(spark, root, cfg, checkpoint=True), f"{out}/features")
    fits = [lambda d=d: channel_model.train_channel_model(table, params=params, before=d)[0] for d in dates]
    models = dict(zip(dates, selection.fit_together(spark, fits)))
    for date, trained in models.items():
        channel_model.save_model(trained, f"{out}/candidates/{date}")
    scored = write_table(selection.score_releases(table, models), f"{out}/scored")
    decided = spark.createDataFrame(selection.decide_releases(selection.release_counts(scored), dates), selection.DECISION_SCHEMA)
    decisions = write_table(decided, f"{out}/decisions")
    in_use = [(i + 1, r.model_date) for i, r in enumerate(decisions.orderBy("release_date").collect())]
    in_use = spark.createDataFrame(in_use, "period int, release_date date")
    write_table(scored.join(in_use, ["period", "release_date"]).select("release_date", *channel_model.KEYS, channel_model.LABEL, "predicted_channel"), f"{out}/predictions")
    return decisions.drop("model_date")


def saved_model_comparison_job(spark, root, candidate_path: str, champion_path: str, output_dir: str | None = None, cfg=DEFAULT_CONFIG,
                               table: DataFrame | None = None):
    """Score two saved models on the same holdout rows and decide which to deploy.

    Fails if either model is missing.  Writes below output_dir the predictions, a classification report per model
    (`reports`) and the decision (`decision`), which it returns.  table is the feature table, if it has been built already.
    """
    from channelscope.plans import model as channel_model

    models = {role: channel_model.ChannelModel.load(spark, path) for role, path in (("candidate", candidate_path), ("champion", champion_path))}
    out = output_dir or fresh_folder(spark, "model_comparison")
    table = feature_table(spark, root, cfg, checkpoint=True) if table is None else table
    holdout = channel_model.labelled_rows(table).filter(features.holdout_flag())
    parts = [m.predict(holdout, (*channel_model.KEYS, channel_model.LABEL)).withColumn("role", F.lit(role)) for role, m in models.items()]
    scored = write_table(parts[0].unionByName(parts[1]), f"{out}/predictions")
    pairs = evaluation.pair_counts(scored, ["role"], channel_model.LABEL, "predicted_channel")
    write_table(evaluation.classification_report(pairs, ["role"]), f"{out}/reports")
    return write_table(channel_model.compare_models(scored), f"{out}/decision")


def model_feature_importance_job(spark, model_path: str):
    """How much a saved channel model relies on each feature."""
    from channelscope.plans.model import ChannelModel, feature_importance

    return feature_importance(ChannelModel.load(spark, model_path))


def next_week_forecast_job(spark, root, output_dir: str | None = None, start: dt.date = dt.date(2024, 7, 1), cfg=DEFAULT_CONFIG):
    """Foretell each city's optimal channel a week ahead from start on, learning from earlier weeks only.

    A short run of shallow trees is enough, as most cities keep their channel.  Saves the model with its input schema below output_dir.
    """
    from channelscope.plans import model as channel_model

    out = output_dir or fresh_folder(spark, "channel_forecast")
    rows = write_table(feature_table(spark, root, cfg, checkpoint=True), f"{out}/features")
    trained, forecasts = channel_model.forecast_channels(rows, start, {"maxIter": 10, "maxDepth": 4})
    channel_model.save_model(trained, f"{out}/model", channel_model.forecast_schema())
    return write_table(forecasts, f"{out}/forecasts")


def channel_classifier_predict_job(spark, root, model_path: str, cfg=DEFAULT_CONFIG, table: DataFrame | None = None):
    """Predict the optimal channel of every feature table row with a saved model.

    table is the feature table, if it has been built already.
    """
    from channelscope.plans.model import ChannelModel

    return ChannelModel.load(spark, model_path).predict(feature_table(spark, root, cfg, checkpoint=True) if table is None else table)


def model_round_trip_job(spark, root, trained, output_dir: str | None = None, cfg=DEFAULT_CONFIG, table: DataFrame | None = None):
    """Save a trained pipeline to a fresh folder, load it in a new session and compare
    predictions on every feature table row: week_start, city_id, before, after.

    table is the feature table, if it has been built already.
    """
    from channelscope.plans.model import ChannelModel, feature_schema, save_model

    rows = feature_table(spark, root, cfg, checkpoint=True) if table is None else table
    path = output_dir or fresh_folder(spark, "channel_model_copy")
    save_model(trained, path)
    before = ChannelModel(trained, feature_schema()).predict(rows).withColumnRenamed("predicted_channel", "before")
    after = ChannelModel.load(spark.newSession(), path).predict(rows).withColumnRenamed("predicted_channel", "after")
    return before.join(after, ["week_start", "city_id"], "full")


def batch_channel_scoring_job(spark, paths, model_path: str, output_dir: str | None = None):
    """Score CSV files of feature rows (bound by header name) with a saved model.

    Predictions are written with the path of their source file and returned: source_file,
    week_start, city_id, predicted_channel.
    """
    from channelscope.plans.model import KEYS, ChannelModel
    from channelscope.schemas import FEATURE_TABLE_SCHEMA
    from pyspark.sql import types as T

    model = ChannelModel.load(spark, model_path)
    wanted = set(model.schema.fieldNames()) | set(KEYS)
    schema = T.StructType([f for f in FEATURE_TABLE_SCHEMA.fields if f.name in wanted])
    rows = read_csv(spark, paths, schema)
    scored = model.predict(rows, keep=("source_file", *KEYS))
    out = output_dir or fresh_folder(spark, "batch_scores")
    scored.write.parquet(out)
    return spark.read.parquet(out).select("source_file", *KEYS, "predicted_channel")


def best_run_registration_job(spark, root, model_name: str = "channel-model", registry: str | None = None):
    """Register the latest experiment's best run as the next version of model_name.

    registry is the versions table that the job reads and appends to, so a second run gives the
    next version.  Where it does not exist yet, or none is named, it starts as a copy of
    model_versions.  Fails before writing when no run of the latest experiment records f1_score.
    """
    model_runs, versions = _load(spark, root, "model_runs", "model_versions")
    target = registry or f"{fresh_folder(spark, 'registrations')}/model_versions"
    try:
        versions, exists = spark.read.schema(versions.schema).parquet(target), True
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        exists = False
    registered = write_table(runs.best_run_registration(model_runs, versions, model_name), fresh_folder(spark, "registration"))
    if registered.isEmpty():
        raise runs.RegistrationError("no run of the latest experiment records f1_score")
    next_id = versions.agg((F.coalesce(F.max("version_id"), F.lit(0)) + 1).alias("n")).first()["n"]
    row = registered.select(F.lit(next_id).alias("version_id"), "model_name", "version", F.current_timestamp().alias("created_at"), "run_id", "source_path")
    row = row.select(*[F.col(f.name).cast(f.dataType) for f in versions.schema.fields])
    if not exists:
        versions.write.parquet(target)
    row.write.mode("append").parquet(target)
    return registered
