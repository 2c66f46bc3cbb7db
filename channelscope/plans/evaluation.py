"""Evaluation of logged or fresh predictions: accuracy, per-class report, confusion counts,
run-style metrics, trends, promotion decisions and drift.

Every metric is derived from one small table of (group, actual, predicted, n) counts, so
the large prediction table is scanned and shuffled once per report, and everything after
that touches at most groups x classes^2 rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.operators.dedup import distinct_by_key
from channelscope.plans.runs import latest_two_versions
from channelscope.session import cut_lineage

VERSION = ["model_name", "model_version"]


def unique_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction_id (rows sharing one are exact copies)."""
    return distinct_by_key(predictions, "prediction_id")


def counted_predictions(predictions: DataFrame) -> DataFrame:
    """Unique predictions whose predicted and actual labels are both known."""
    return unique_predictions(predictions).filter(F.col("predicted_channel").isNotNull() & F.col("actual_channel").isNotNull())


def accuracy_by_version(predictions: DataFrame) -> DataFrame:
    """Per version: scored (distinct predictions), counted, correct and accuracy."""
    u = unique_predictions(predictions)
    known = F.col("predicted_channel").isNotNull() & F.col("actual_channel").isNotNull()
    agg = u.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(known, True)).alias("counted"),
        F.count(F.when(known & (F.col("predicted_channel") == F.col("actual_channel")), True)).alias("correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("counted").cast("double")))


def pair_counts(rows: DataFrame, group: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """(group, actual, predicted, n) over rows with both labels."""
    return rows.groupBy(*group, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def version_pairs(predictions: DataFrame) -> DataFrame:
    """Label pair counts per version, written once, so a report that needs them several times reads the predictions once."""
    return cut_lineage(pair_counts(counted_predictions(predictions), VERSION, "actual_channel", "predicted_channel"))


def class_counts(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per (group, class): support, predicted count and true positives, over the union of
    actual and predicted classes."""
    roles = F.explode(F.array(
        F.struct(F.col("actual").alias("class_label"), F.col("n").alias("support"), F.lit(0).cast("long").alias("pred"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("predicted").alias("class_label"), F.lit(0).cast("long").alias("support"), F.col("n").alias("pred"),
                 F.lit(0).cast("long").alias("tp")),
    ))
    exploded = pairs.select(*group, roles.alias("_r")).select(*group, "_r.*")
    return exploded.groupBy(*group, "class_label").agg(
        F.sum("support").alias("support"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp"))


def _zero_div(num, den) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_metrics(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per (group, class): precision, recall, f1 and support; any 0/0 is 0."""
    c = class_counts(pairs, group)
    p = _zero_div(F.col("tp"), F.col("pred"))
    r = _zero_div(F.col("tp"), F.col("support"))
    c = c.withColumns({"precision": p, "recall": r})
    f1 = _zero_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.withColumn("f1", f1).select(*group, "class_label", "precision", "recall", "f1", F.col("support").cast("long"))


def classification_report(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class rows plus 'macro avg' and 'weighted avg' rows per group.

    Both average rows carry support = the group's counted rows.
    """
    per_class = per_class_metrics(pairs, group)
    total = F.sum("support")
    avgs = per_class.groupBy(*group).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        _zero_div(F.sum(F.col("precision") * F.col("support")), total).alias("w_p"),
        _zero_div(F.sum(F.col("recall") * F.col("support")), total).alias("w_r"),
        _zero_div(F.sum(F.col("f1") * F.col("support")), total).alias("w_f"),
        total.cast("long").alias("support"),
    )
    macro = avgs.select(*group, F.lit("macro avg").alias("class_label"), F.col("m_p").alias("precision"),
                        F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), "support")
    weighted = avgs.select(*group, F.lit("weighted avg").alias("class_label"), F.col("w_p").alias("precision"),
                           F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), "support")
    return per_class.unionByName(macro).unionByName(weighted)


def classification_report_by_version(predictions: DataFrame) -> DataFrame:
    return classification_report(version_pairs(predictions), VERSION)


def confusion_matrix(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, actual, predicted, n) for every ordered pair of the group's classes, zeros included.

    The class set of a group is bounded by the label domain; the grid is built per group
    from that set and left-joined to the observed counts.
    """
    classes = class_counts(pairs, group).groupBy(*group).agg(F.sort_array(F.collect_list("class_label")).alias("_c"))
    grid = classes.select(*group, F.explode("_c").alias("actual"), "_c").select(*group, "actual", F.explode("_c").alias("predicted"))
    return grid.join(pairs, [*group, "actual", "predicted"], "left").select(
        *group, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def confusion_matrix_by_version(predictions: DataFrame) -> DataFrame:
    return confusion_matrix(version_pairs(predictions), VERSION).select(
        *VERSION, F.col("actual").alias("actual_channel"), F.col("predicted").alias("predicted_channel"), "n")


def metrics_table(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Run-style metrics in long form: accuracy, precision_<c>, recall_<c>, f1_score_<c>, f1_score.

    f1_score is the support-weighted mean of the per-class F1.
    """
    per_class = per_class_metrics(pairs, group)
    long = per_class.select(*group, F.explode(F.array(
        F.struct(F.concat(F.lit("precision_"), "class_label").alias("metric"), F.col("precision").alias("value")),
        F.struct(F.concat(F.lit("recall_"), "class_label").alias("metric"), F.col("recall").alias("value")),
        F.struct(F.concat(F.lit("f1_score_"), "class_label").alias("metric"), F.col("f1").alias("value")),
    )).alias("_m")).select(*group, "_m.*")
    overall = pairs.groupBy(*group).agg(
        _zero_div(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)), F.sum("n")).alias("accuracy"))
    # Added up in order of size, so that the last digit never depends on how Spark deals the classes.
    parts = F.array_sort(F.collect_list(F.col("f1") * F.col("support")))
    weighted = per_class.groupBy(*group).agg(_zero_div(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.sum("support")).alias("f1_score"))
    acc = overall.select(*group, F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    f1 = weighted.select(*group, F.lit("f1_score").alias("metric"), F.col("f1_score").alias("value"))
    return long.unionByName(acc).unionByName(f1)


def version_metrics_table(predictions: DataFrame) -> DataFrame:
    return metrics_table(version_pairs(predictions), VERSION)


def weekly_accuracy_by_version(predictions: DataFrame) -> DataFrame:
    """Accuracy of each version per scored week."""
    c = counted_predictions(predictions)
    agg = c.groupBy(*VERSION, "week_start").agg(
        F.count(F.lit(1)).alias("counted"),
        F.count(F.when(F.col("predicted_channel") == F.col("actual_channel"), True)).alias("correct"))
    return agg.withColumn("accuracy", F.col("correct") / F.col("counted"))


def version_accuracy_trend(predictions: DataFrame) -> DataFrame:
    """Each version's accuracy beside the next lower version of the same model name."""
    acc = accuracy_by_version(predictions).filter(F.col("accuracy").isNotNull())
    w = Window.partitionBy("model_name").orderBy("model_version")
    out = acc.select("model_name", "model_version", "accuracy",
                     F.lag("model_version").over(w).alias("previous_version"),
                     F.lag("accuracy").over(w).alias("previous_accuracy"))
    return out.withColumn("delta", F.col("accuracy") - F.col("previous_accuracy"))


def champion_challenger(candidate_accuracy: F.Column, champion_accuracy: F.Column) -> F.Column:
    """Promote only when both accuracies are known and the candidate is strictly better."""
    return F.coalesce(candidate_accuracy > champion_accuracy, F.lit(False))


def champion_challenger_promotion(versions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per model name: newest version vs the one before on logged outcomes, and the decision."""
    two = latest_two_versions(versions)
    pairs = two.groupBy("model_name").agg(
        F.max(F.when(F.col("role") == "candidate", F.col("version"))).alias("candidate_version"),
        F.max(F.when(F.col("role") == "champion", F.col("version"))).alias("champion_version"))
    acc = accuracy_by_version(predictions).select("model_name", "model_version", "accuracy")
    cand = acc.select("model_name", F.col("model_version").alias("candidate_version"), F.col("accuracy").alias("candidate_accuracy"))
    champ = acc.select("model_name", F.col("model_version").alias("champion_version"), F.col("accuracy").alias("champion_accuracy"))
    out = pairs.join(cand, ["model_name", "candidate_version"], "left").join(champ, ["model_name", "champion_version"], "left")
    return out.select("model_name", "candidate_version", "champion_version", "candidate_accuracy", "champion_accuracy",
                      champion_challenger(F.col("candidate_accuracy"), F.col("champion_accuracy")).alias("promote"))


def prediction_label_agreement(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per version: predictions, how many found a computed label, and how many agree with it.

    Predictions are first counted per (version, week, city, predicted channel), so the join
    to the labels sees at most one row per such cell however many predictions a hot city
    logs; the per-version sums of those counts are exact.
    """
    p = unique_predictions(predictions).filter(F.col("predicted_channel").isNotNull())
    cells = p.groupBy(*VERSION, "week_start", "city_id", "predicted_channel").agg(F.count(F.lit(1)).alias("_n"))
    lab = labels.select("week_start", "city_id", F.col("optimal_channel").alias("_label"))
    joined = cells.join(lab, ["week_start", "city_id"], "left")
    agg = joined.groupBy(*VERSION).agg(
        F.sum("_n").alias("predictions"),
        F.sum(F.when(F.col("_label").isNotNull(), F.col("_n")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("predicted_channel") == F.col("_label"), F.col("_n")).otherwise(0)).alias("agree"))
    return agg.withColumn("agreement", F.try_divide(F.col("agree").cast("double"), F.col("matched").cast("double")))


def prediction_drift(predictions: DataFrame, threshold: float = 0.2, floor: float = 1e-4) -> DataFrame:
    """Week-over-week drift of the predicted and the actual label mix per model name.

    For each model name, kind ('predicted' or 'actual') and week with labels, compare the
    label shares with those of the previous week that has labels: the population stability
    index sum((p - q) * ln(p / q)) with shares floored at `floor`, and the total variation
    distance.  drifted is true when the index exceeds `threshold`.
    """
    u = unique_predictions(predictions)
    kinds = F.explode(F.array(
        F.struct(F.lit("predicted").alias("kind"), F.col("predicted_channel").alias("label")),
        F.struct(F.lit("actual").alias("kind"), F.col("actual_channel").alias("label")),
    ))
    long = u.select("model_name", "week_start", kinds.alias("_k")).select("model_name", "week_start", "_k.*")
    long = long.filter(F.col("label").isNotNull() & F.col("week_start").isNotNull())
    counts = cut_lineage(long.groupBy("model_name", "kind", "week_start", "label").agg(F.count(F.lit(1)).alias("n")))
    group = ["model_name", "kind"]
    totals = counts.groupBy(*group, "week_start").agg(F.sum("n").alias("rows"))
    totals = totals.withColumn("previous_week", F.lag("week_start").over(Window.partitionBy(*group).orderBy("week_start")))
    shares = counts.join(totals.select(*group, "week_start", "rows"), [*group, "week_start"]).select(
        *group, "week_start", "label", (F.col("n") / F.col("rows")).alias("share"))
    cur = totals.filter(F.col("previous_week").isNotNull()).join(shares, [*group, "week_start"], "left").select(
        *group, "week_start", "previous_week", "rows", "label", F.col("share").alias("p"))
    prev = shares.select(*group, F.col("week_start").alias("previous_week"), "label", F.col("share").alias("q"))
    weeks = totals.filter(F.col("previous_week").isNotNull()).select(*group, "week_start", "previous_week", "rows")
    # Labels seen in either week: union of the two weeks' labels, then both shares (0 if absent).
    cur_labels = cur.select(*group, "week_start", "previous_week", "label")
    prev_labels = weeks.join(prev, [*group, "previous_week"]).select(*group, "week_start", "previous_week", "label")
    labels = cur_labels.unionByName(prev_labels).distinct()
    both = (labels.join(cur.select(*group, "week_start", "label", "p"), [*group, "week_start", "label"], "left")
            .join(prev, [*group, "previous_week", "label"], "left"))
    p = F.greatest(F.coalesce(F.col("p"), F.lit(0.0)), F.lit(floor))
    q = F.greatest(F.coalesce(F.col("q"), F.lit(0.0)), F.lit(floor))
    tv = F.abs(F.coalesce(F.col("p"), F.lit(0.0)) - F.coalesce(F.col("q"), F.lit(0.0)))
    agg = both.groupBy(*group, "week_start", "previous_week").agg(
        F.sum((p - q) * F.ln(p / q)).alias("psi"), (F.sum(tv) / 2).alias("total_variation"))
    out = agg.join(weeks, [*group, "week_start", "previous_week"])
    return out.select("model_name", "kind", "week_start", "previous_week", "rows", "psi", "total_variation",
                      (F.col("psi") > F.lit(threshold)).alias("drifted"))
