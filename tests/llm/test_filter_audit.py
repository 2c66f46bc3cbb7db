"""The filter audit against SQL that counts document by document, on made-up and stored rows."""

from pathlib import Path

import duckdb
import pytest

from channelscope.llm import filter_audit, jobs

SQL = Path(filter_audit.__file__).with_suffix(".sql").read_text()


def by_sql(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return sorted(tuple(int(v) if k > 1 else v for k, v in enumerate(r)) for r in con.sql(SQL).fetchall())


def test_made_up_documents(spark):
    long, loud = " ".join(f"word{k}" for k in range(220)), "A B " * 150
    texts = [long, long, loud, loud + "#", "short", "short", None, "", "same " * 300, "same\x0b" * 300, " \t\n", "50 % off", long + "ÉÀ", "x" * 50000]
    docs = spark.createDataFrame([(k, t, "ab"[k % 2] if k % 5 else None, 0) for k, t in enumerate(texts)] + [(99, long, "", 0)], "doc_id long, text string, source string, mask int")
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(9)] + [(10, None, None), (77, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels)
    assert sorted(map(tuple, got.collect())) == by_sql(docs.toPandas(), labels.toPandas())
    assert got.count() == 3 * 600 and filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_repeated_rows_and_missing_ids_are_no_copies(spark):
    docs = spark.createDataFrame([(5, "t", "s"), (5, "t", "s"), (None, "t", "s"), (6, "t", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, 0)], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (3, 1, 0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, name):
    tables = [duckdb.sql(f"SELECT * FROM '{data_root}/{name}/{t}.parquet'").df() for t in ("documents", "labels")]
    assert sorted(map(tuple, jobs.filter_audit_job(spark, f"{data_root}/{name}").collect())) == by_sql(*tables)
