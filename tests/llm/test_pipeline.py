"""Pipeline stages on made-up documents with awkward columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, `source url` string, `a.b` int, key int, row int, removed_sentences int, replaced int, score int"


def prose(rng, n):
    return " ".join(rng.choice("bcdfgklm") + rng.choice("aeiou") + rng.choice("nprst") + rng.choice("aeiou") + "." * (k % 9 == 8) for k in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    texts = [prose(rng, 80) for _ in range(12)] + [None, "", "x" * 200000]
    rows = [(k, t, f"u{k}", k, k, k, k, k, k) for k, t in enumerate(texts)]
    rows += [rows[3], (None, "alone here", "n", 1, 1, 1, 1, 1, 1), (None, "alone here", "n", 1, 1, 1, 1, 1, 1)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def root(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 4 == 0)) for k in range(12)] + [(5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_empty_tables(spark, documents, root, name, stage):
    out = stage(spark, documents, root)
    assert stage(spark, documents.limit(0), root).count() == 0
    if name != "packing":
        assert out.dtypes == documents.dtypes
        rows = {r.doc_id: r for r in out.collect()}
        assert all(r[c] == (1 if k is None else k) for k, r in rows.items() for c in ("a.b", "key", "row", "removed_sentences", "replaced", "score"))


def test_rows_that_repeat_a_document_stay_once(spark, documents, root):
    out = dict(corpus_pipeline.STAGES)["near duplicates"](spark, documents, root)
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in out.collect()) == [-1, *range(15)]


def test_whole_pipeline(spark, root):
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} >= {13, 14}
