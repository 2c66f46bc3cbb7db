"""The channel classifier: training, evaluation, saving, loading and scoring.

The model is one Spark ML pipeline, so a saved model carries every step that turns a
feature row into a label text:

1. a SQL step that casts numeric features to double and replaces missing values by a
   sentinel far below any real value (trees split it off; no fitted statistics needed,
   so a column that is entirely missing still works);
2. category indexers for city tier, income bracket and festival, unseen or missing
   values going to an extra index;
3. the feature vector;
4. multiclass boosted trees as one-vs-rest binary gradient-boosted trees (depth 6,
   step 0.1, 100 rounds, seed 42), the binary models fitted in parallel;
5. the way back from class index to label text.

Labels are indexed by their rank among the distinct labels sorted ascending.  The input
schema is saved beside the pipeline, and scoring rejects input that lacks a feature
column instead of filling it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest, OneVsRestModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.plans.evaluation import champion_challenger, confusion_matrix, metrics_table, pair_counts
from channelscope.plans.features import holdout_flag
from channelscope.schemas import FEATURE_TABLE_SCHEMA

LABEL = "optimal_channel"
KEYS = ("week_start", "city_id")
CATEGORICAL = ("city_tier", "income_bracket", "festival")
# Columns that are not features: keys, the city's name, and the scores that define the label.
NOT_FEATURES = {"week_start", "city_id", "city_name", LABEL} | {f"combined_{c}" for c in
                                                               ("ecommerce", "general_trade", "horeca", "modern_trade", "qcommerce")}
EARLIER_LABELS = ("this_week", "week_before")
MISSING = -1.0e9
# Training rows per task.  Every task sends its statistics for each level of each tree, so more tasks than that cost more than they save.
FIT_ROWS = 10_000

# Gradient-boosted trees: depth, learning rate, rounds and seed of the channel model.
TREE_PARAMS = {"maxDepth": 6, "stepSize": 0.1, "maxIter": 100, "seed": 42}


def feature_schema(schema: T.StructType = FEATURE_TABLE_SCHEMA) -> T.StructType:
    """The model's input columns: every feature table column that is a feature."""
    return T.StructType([f for f in schema.fields if f.name not in NOT_FEATURES])


def forecast_schema() -> T.StructType:
    """The forecast's input columns: a week's features, the scores behind its label, and its own and the last week's label."""
    scores = [f for f in FEATURE_TABLE_SCHEMA.fields if f.name.startswith("combined_")]
    return T.StructType([*feature_schema().fields, *scores, *[T.StructField(c, T.StringType()) for c in EARLIER_LABELS]])


def numeric_features(schema: T.StructType) -> list:
    return [f.name for f in schema.fields if f.name not in categorical_features(schema)]


def categorical_features(schema: T.StructType) -> list:
    return [f.name for f in schema.fields if f.name in (*CATEGORICAL, *EARLIER_LABELS)]


def build_pipeline(schema: T.StructType, label_indexer: StringIndexerModel, params: dict | None = None,
                   parallelism: int = 5) -> Pipeline:
    params = {**TREE_PARAMS, **(params or {})}
    numeric, categorical = numeric_features(schema), categorical_features(schema)
    fill = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING}) AS `{c}__x`" for c in numeric)
    prepare = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
    cats = StringIndexer(inputCols=categorical, outputCols=[f"{c}__i" for c in categorical],
                         handleInvalid="keep", stringOrderType="alphabetAsc")
    assemble = VectorAssembler(inputCols=[f"{c}__x" for c in numeric] + [f"{c}__i" for c in categorical],
                               outputCol="features", handleInvalid="keep")
    trees = GBTClassifier(labelCol="label", featuresCol="features", checkpointInterval=10, **params)
    ovr = OneVsRest(classifier=trees, labelCol="label", featuresCol="features", predictionCol="prediction",
                    parallelism=parallelism)
    back = IndexToString(inputCol="prediction", outputCol="predicted_channel", labels=label_indexer.labels)
    return Pipeline(stages=[prepare, cats, assemble, ovr, back])


def labelled_rows(features: DataFrame) -> DataFrame:
    return features.filter(F.col(LABEL).isNotNull())


def fit_label_indexer(rows: DataFrame) -> StringIndexerModel:
    """Label texts to 0..k-1 by ascending order; the fitted labels are the way back."""
    return StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc").fit(rows)


def fit_trees(rows: DataFrame, schema: T.StructType, indexer: StringIndexerModel, params: dict | None = None) -> PipelineModel:
    """Fit the model on indexed rows.  Trees get a bin for every category and one for values unseen in training.

    The rows are dealt by key over as many tasks as their number needs, however many parts their table came in.
    """
    count, *kinds = rows.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in categorical_features(schema)]).first()
    dealt = rows.repartition(max(1, -(-count // FIT_ROWS)), *KEYS).sortWithinPartitions(*KEYS)
    return build_pipeline(schema, indexer, {"maxBins": max(32, *(n + 1 for n in kinds)), **(params or {})}).fit(dealt)


def train_channel_model(features: DataFrame, seed: int = 42, test_fraction: float = 0.2, params: dict | None = None, before: dt.date | None = None):
    """Fit the channel model on the train part of the labelled rows, or on its weeks before a date.

    Returns (model, test_predictions), test_predictions holding the keys, the label and
    predicted_channel for the held-out rows.
    """
    rows = labelled_rows(features).withColumn("is_test", holdout_flag(seed, test_fraction, KEYS))
    indexer = fit_label_indexer(rows)
    indexed = indexer.transform(rows)
    training = indexed.filter(~F.col("is_test"))
    model = fit_trees(training if before is None else training.filter(F.col("week_start") < F.lit(before)), feature_schema(), indexer, params)
    test = model.transform(indexed.filter(F.col("is_test")))
    return model, test.select(*KEYS, LABEL, "predicted_channel")


def holdout_metrics(test_predictions: DataFrame) -> DataFrame:
    """metric, value: accuracy, precision_/recall_/f1_score_<label> and weighted f1_score."""
    pairs = pair_counts(test_predictions, [], LABEL, "predicted_channel")
    return metrics_table(pairs, []).select("metric", "value")


def holdout_confusion(test_predictions: DataFrame) -> DataFrame:
    pairs = pair_counts(test_predictions, [], LABEL, "predicted_channel")
    return confusion_matrix(pairs, [])


def save_model(model: PipelineModel, path: str, schema: T.StructType | None = None) -> None:
    """Save the pipeline (label mapping included) and its input schema below path, which must not hold a model yet."""
    spark = SparkSession.getActiveSession()
    model.save(f"{path}/pipeline")
    schema_json = (schema or feature_schema()).json()
    spark.createDataFrame([(schema_json,)], "input_schema string").coalesce(1).write.json(f"{path}/input_schema")


class ChannelModel:
    """A loaded channel model: the pipeline and the input schema it was trained on."""

    def __init__(self, pipeline: PipelineModel, schema: T.StructType):
        self.pipeline = pipeline
        self.schema = schema

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChannelModel":
        schema_json = spark.read.json(f"{path}/input_schema").first()["input_schema"]
        return cls(PipelineModel.read().session(spark).load(f"{path}/pipeline"), T.StructType.fromJson(json.loads(schema_json)))

    def predict(self, rows: DataFrame, keep=KEYS) -> DataFrame:
        """keep columns plus predicted_channel (a label text, never null) per input row.

        Input lacking a feature column raises; a label column, if present, is ignored.
        """
        missing = [c for c in self.schema.fieldNames() if c not in rows.columns]
        if missing:
            raise ValueError(f"input lacks feature columns {missing}")
        inputs = rows.select(*keep, *[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        return self.pipeline.transform(inputs).select(*keep, "predicted_channel")


def feature_importance(model: ChannelModel) -> DataFrame:
    """feature and importance for every input column of a channel model; the values sum to 1.

    The trees of each label measure how much a feature's splits purify their nodes.  The labels count alike.  A category
    column is a single feature, and one that no tree splits on has 0.
    """
    trees = next(stage for stage in model.pipeline.stages if isinstance(stage, OneVsRestModel)).models
    names = numeric_features(model.schema) + categorical_features(model.schema)
    total = sum(t.featureImportances.toArray() for t in trees)
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(n, float(v / (total.sum() or 1))) for n, v in zip(names, total)], "feature string, importance double")


def compare_models(scored: DataFrame) -> DataFrame:
    """Which of two models to deploy, from their predictions (role, optimal_channel, predicted_channel) of the same rows.

    One row per role with test_rows, accuracy, f1_score and deployed.  The candidate is deployed only if its
    accuracy is strictly higher; a label that a model never saw counts as a miss.
    """
    pairs = pair_counts(scored, ["role"], LABEL, "predicted_channel")
    metrics = metrics_table(pairs, ["role"]).groupBy("role").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("accuracy", "f1_score")])
    rows = pairs.groupBy("role").agg(F.sum("n").alias("test_rows")).join(metrics, "role")
    better = champion_challenger(*[rows.filter(F.col("role") == r).select("accuracy").scalar() for r in ("candidate", "champion")])
    return rows.select("role", "test_rows", "accuracy", "f1_score", ((F.col("role") == "candidate") == better).alias("deployed"))


def forecast_examples(features: DataFrame) -> DataFrame:
    """Every feature row with the label of its city seven days later, to be foretold from this week and the last.

    week_start is the week foretold.  Nothing but that label comes from later rows.
    """
    def label(days: int, name: str) -> DataFrame:
        return features.select(F.date_add("week_start", days).alias("week_start"), "city_id", F.col(LABEL).alias(name))

    rows = features.withColumnRenamed(LABEL, "this_week").join(label(7, "week_before"), list(KEYS), "left")
    rows = rows.withColumn("week_start", F.date_add("week_start", 7)).join(label(0, LABEL), list(KEYS), "left")
    return rows.select(*KEYS, *forecast_schema().fieldNames(), LABEL)


def forecast_channels(features: DataFrame, start: dt.date, params: dict | None = None) -> tuple[PipelineModel, DataFrame]:
    """Learn from weeks before start and foretell the label of every later one.

    Returns the model and its forecasts: week_start, city_id, predicted_channel and actual_channel, which is null until known.
    """
    rows = forecast_examples(features)
    learnt = rows.filter((F.col("week_start") < F.lit(start)) & F.col(LABEL).isNotNull())
    indexer = fit_label_indexer(learnt)
    model = fit_trees(indexer.transform(learnt), forecast_schema(), indexer, params)
    later = rows.filter(F.col("week_start") >= F.lit(start)).withColumnRenamed(LABEL, "actual_channel")
    return model, ChannelModel(model, forecast_schema()).predict(later, (*KEYS, "actual_channel")).select(*KEYS, "predicted_channel", "actual_channel")


def run_record(run_id: str, metrics: DataFrame, params: dict) -> DataFrame:
    """One training run as a row shaped like the run table: run_id, params and metrics."""
    param_list = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(str(v)).alias("value")) for k, v in sorted(params.items())])
    return metrics.agg(F.sort_array(F.collect_list(F.struct(F.col("metric").alias("name"), "value"))).alias("metrics")).select(
        F.lit(run_id).alias("run_id"), param_list.alias("params"), "metrics")
