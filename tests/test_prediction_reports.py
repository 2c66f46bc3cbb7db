"""Prediction reports on five hand-counted predictions."""

from __future__ import annotations

import datetime as dt

import pytest

from channelscope.plans import evaluation
from channelscope.schemas import SOURCE_SCHEMAS

PAIRS = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a"), (None, "a"), ("a", None)]  # actual, predicted


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(k, "m", 1, dt.date(2024, 1, 1), k, predicted, actual, 0.5, dt.datetime(2024, 1, 2)) for k, (actual, predicted) in enumerate(PAIRS)]
    return spark.createDataFrame(rows + rows[:2], SOURCE_SCHEMAS["prediction_log"])


def test_classification_report(predictions):
    got = {r.class_label: (r.precision, r.recall, r.f1, r.support) for r in evaluation.classification_report_by_version(predictions).collect()}
    want = {"a": (1 / 2, 1 / 2, 1 / 2, 2), "b": (2 / 3, 1, 4 / 5, 2), "c": (0, 0, 0, 1),
            "macro avg": (7 / 18, 1 / 2, 13 / 30, 5), "weighted avg": (7 / 15, 3 / 5, 13 / 25, 5)}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_confusion_counts_have_zeros(predictions):
    got = {(r.actual_channel, r.predicted_channel): r.n for r in evaluation.confusion_matrix_by_version(predictions).collect()}
    assert got == {(x, y): 0 for x in "abc" for y in "abc"} | {("a", "a"): 1, ("a", "b"): 1, ("b", "b"): 2, ("c", "a"): 1}


def test_metrics_table(predictions):
    got = {r.metric: r.value for r in evaluation.version_metrics_table(predictions).collect()}
    assert len(got) == 11 and (got["accuracy"], got["f1_score"], got["recall_b"], got["precision_a"]) == pytest.approx((3 / 5, 13 / 25, 1, 1 / 2))
