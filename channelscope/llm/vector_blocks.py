"""Vectors in blocks of bounded size, paired so that every query meets every vector once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_id(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """id and vector (array of double) of every usable row; of rows that share an id the largest vector stays.

    Null ids, null or empty vectors, and vectors with a null or non-finite component take no part.
    """
    usable = F.expr("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    return rows.filter(F.coalesce(usable, F.lit(False))).groupBy("id").agg(F.max("vector").alias("vector"))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors of a group as arrays, by id."""
    table = table.combine_chunks().sort_by("id")
    column = table["vector"].combine_chunks()
    return table["id"].to_numpy(), column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def search_blocks(queries: DataFrame, vectors: DataFrame, query_rows: int, vector_rows: int,
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """search(vectors, queries) for every pair of a vector block and a query block of the same dimension.

    Both inputs have id and vector; other columns come along.  Blocks are dealt by a hash of the id and hold about the given
    number of rows, so no task grows with the tables; only the number of pairs does.
    """
    def blocks(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        block: Column = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        return rows.select("*", F.size("vector").alias("dim"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    q, v = blocks(queries, query_rows), blocks(vectors, vector_rows)
    keys = ["dim", "vector_block", "query_block"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right)

    return (dealt(vectors, "vector_block", v, "query_block", q).groupBy(*keys)
            .cogroup(dealt(queries, "query_block", q, "vector_block", v).groupBy(*keys)).applyInArrow(run, schema))
