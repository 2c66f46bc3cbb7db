"""Exact top-k inner product search by the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.vector_blocks import matrix, search_blocks

FIRST_DEPTH = 32
BATCH = 256
ROWS = 4096


class SortedLists:
    """A block of integer vectors with one sorted list of rows per dimension, read from both ends.

    Every query reads the lists to the same depths, each twice the one before.  So the rows are kept in the order in
    which the lists first name them, and a depth stands for the rows up to `ends` and the highest and lowest values not yet passed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        n, dims = vectors.shape
        place = np.minimum(np.arange(n), np.arange(n)[::-1])
        depths = [min(FIRST_DEPTH, n)]
        while depths[-1] < n:
            depths.append(min(depths[-1] * 2, n))
        depths, first = np.array(depths), np.full(n, n)
        self.high, self.low = (np.empty((len(depths), dims), vectors.dtype) for _ in range(2))
        for d in range(dims):
            order = np.argsort(vectors[:, d], kind="stable")
            first[order] = np.minimum(first[order], place)
            self.high[:, d], self.low[:, d] = vectors[order[n - depths], d], vectors[order[depths - 1], d]
        named = np.argsort(first, kind="stable")
        self.ids, self.vectors, self.ends = ids[named], vectors[named], np.searchsorted(first[named], depths)

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and score of the k best vectors for every query but its own; ties go to the smaller id.

        A row that no list has named yet scores at most the sum of the values now reached.  Once that bound is below
        a query's kth score, the query reads no further.
        """
        none = np.iinfo(queries.dtype).min if queries.dtype.kind == "i" else -np.inf
        least = np.full(len(queries), none, queries.dtype)
        asks, at = np.arange(len(queries)), 0
        query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        for end, high, low in zip(self.ends, self.high, self.low):
            while at < end and len(asks):
                stop = min(at + ROWS, end)
                scores = queries[asks] @ self.vectors[at:stop].T
                if stop - at > k:  # one more than k, as the query's own row may be among them
                    least[asks] = np.maximum(least[asks], np.partition(scores, -k - 1, axis=1)[:, -k - 1])
                q, r = np.nonzero(scores >= least[asks][:, None])
                other = self.ids[at + r] != own[asks[q]]
                q, r = q[other], r[other]
                query, row, score = (np.concatenate(x) for x in ((query, asks[q]), (row, at + r), (score, scores[q, r])))
                order = np.lexsort((self.ids[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                least[query[rank == k - 1]] = score[rank == k - 1]
                query, row, score, at = query[rank < k], row[rank < k], score[rank < k], stop
            bound = np.maximum(queries[asks], 0) @ high + np.minimum(queries[asks], 0) @ low
            asks = asks[bound >= least[asks]]
        return query, self.ids[row], score


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20, query_rows: int = 65536,
                       vector_rows: int = 32768) -> DataFrame:
    """query_id, rank, vec_id and score: the k vectors with the highest inner product for every query.

    Both inputs have id and vector, an array of whole numbers.  A query never finds its own id.
    Ties rank by the smaller vec_id, and a query with fewer than k other vectors gets them all.
    Every block returns its own best k, and a window per query keeps the best of those.
    """
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if left.num_rows and right.num_rows:
            (ids, rows), (query_ids, asked) = matrix(left), matrix(right)
            largest = float(np.abs(rows).max()) * float(np.abs(asked).max()) * rows.shape[1]
            kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
            lists = SortedLists(ids, rows.astype(kind))
            for at in range(0, len(asked), BATCH):
                own = query_ids[at:at + BATCH]
                query, vec_id, score = lists.top(own, asked[at:at + BATCH].astype(kind), k)
                found.append((own[query], vec_id, score.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    best = search_blocks(queries, vectors, query_rows, vector_rows, search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
