"""Near-duplicate vectors by hierarchical navigable small-world graphs, one per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.components import connected_components
from channelscope.llm.vector_blocks import matrix, one_per_id, search_blocks
from channelscope.session import fresh_folder

LINKS, GROUP, ENTRIES = 12, 256, 8
CELL, CELLS = 2048, 3


def cells(points: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pivots drawn from the points, one for every 256, and per pivot the points that have it among their CELLS nearest."""
    if len(points) <= CELL:
        return points[:1], [np.arange(len(points))]
    pivots = points[draw.choice(len(points), len(points) // 256, replace=False)]
    nearest = near_pivots(points, pivots, CELLS)
    order = np.argsort(nearest.ravel(), kind="stable")
    return pivots, [part // CELLS for part in np.split(order, np.cumsum(np.bincount(nearest.ravel(), minlength=len(pivots)))[:-1])]


def near_pivots(points: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the `count` pivots nearest to each point."""
    if count >= len(pivots):
        return np.broadcast_to(np.arange(len(pivots)), (len(points), len(pivots)))
    return np.concatenate([np.argpartition(-(points[at:at + GROUP] @ pivots.T), count - 1, axis=1)[:, :count] for at in range(0, len(points), GROUP)])


def _keep_best(ids: np.ndarray, like: np.ndarray, rows: np.ndarray, new_ids: np.ndarray, new_like: np.ndarray) -> None:
    """Put the best of the old and new entries of the given rows into ids and like; an id found twice counts once."""
    width = ids.shape[1]
    all_ids, all_like = np.concatenate([ids[rows], new_ids], 1), np.concatenate([like[rows], new_like], 1)
    by_id = np.argsort(all_ids, axis=1, kind="stable")
    all_ids, all_like = np.take_along_axis(all_ids, by_id, 1), np.take_along_axis(all_like, by_id, 1)
    all_like[:, 1:][all_ids[:, 1:] == all_ids[:, :-1]] = -np.inf
    best = np.argpartition(-all_like, width - 1, axis=1)[:, :width]
    like[rows] = np.take_along_axis(all_like, best, 1)
    ids[rows] = np.where(np.isneginf(like[rows]), -1, np.take_along_axis(all_ids, best, 1))


def _nearest(points: np.ndarray, links: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest others and their similarities, -1 where there are fewer.

    Many points are compared only within their cells, so the work grows little faster than their number.
    """
    n = len(points)
    near, close = np.full((n, links), -1, np.int32), np.full((n, links), -np.inf, np.float32)
    parts = cells(points, draw)[1]
    if 1 < len(parts) and max(map(len, parts)) <= n // 2:
        for part in parts:
            if len(part) > 1:
                found, like = _nearest(points[part], min(links, len(part) - 1), draw)
                _keep_best(near, close, part, np.where(found >= 0, part[found], -1), like)
        return near, close
    chance = np.lib.stride_tricks.sliding_window_view(draw.random(2 * n, np.float32) * np.float32(2e-6), n)
    for at in range(0, n, GROUP):
        likeness = points[at:at + GROUP] @ points.T
        likeness += chance[draw.integers(0, n, len(likeness))]
        likeness[np.arange(len(likeness)), np.arange(at, at + len(likeness))] = -np.inf
        near[at:at + GROUP] = np.argpartition(-likeness, links - 1, axis=1)[:, :links]
        close[at:at + GROUP] = np.take_along_axis(likeness, near[at:at + GROUP], 1)
    return near, close


def neighbours(points: np.ndarray) -> np.ndarray:
    """Each point's LINKS nearest others and up to as many points that chose it; -1 fills the rest.

    Points that are equally near in single precision are chosen at random.  Otherwise all points of a
    tight group would name the same few, and a walk could not reach the rest.
    """
    n, links = len(points), min(LINKS, len(points) - 1)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    if not links:
        return out
    near, close = _nearest(points, links, np.random.default_rng(n))
    out[:, :links] = near
    given = near.ravel() >= 0
    target, source, close = near.ravel()[given], np.repeat(np.arange(n, dtype=np.int32), links)[given], close.ravel()[given]
    order = np.lexsort((-close, target))
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    out[target[place < LINKS], LINKS + place[place < LINKS]] = source[place < LINKS]
    return out


class SmallWorld:
    """Points with links to near ones below a layer of pivots, which lead a search to where it starts."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.pivots, self.cells = cells(points, np.random.default_rng(len(points)))
        self.links = neighbours(points)

    def entries(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The best points for each query in the cells of its nearest pivots; wider beams look into more cells."""
        ids, like = np.full((len(queries), ENTRIES), -1, np.int64), np.full((len(queries), ENTRIES), -np.inf, np.float32)
        nearest = near_pivots(queries, self.pivots, CELLS * beam // 16)
        order = np.argsort(nearest.ravel(), kind="stable")
        asked = np.split(order // nearest.shape[1], np.cumsum(np.bincount(nearest.ravel(), minlength=len(self.pivots)))[:-1])
        for cell, rows in zip(self.cells, asked):
            members, width = self.points[cell], min(ENTRIES, len(cell))
            for at in range(0, len(rows) if width else 0, GROUP):
                some = rows[at:at + GROUP]
                found = queries[some] @ members.T
                best = np.argpartition(-found, width - 1, axis=1)[:, :width]
                _keep_best(ids, like, some, cell[best], np.take_along_axis(found, best, 1))
        return ids

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best `beam` points found for each query and their similarities; -1 where there are fewer."""
        return self._walk(self.points, self.links, queries, entries, beam)

    def _walk(self, points, links, queries, entry, beam):
        """Beam search for all queries at once, four points of each beam per step."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column stands for no point
        mark = np.zeros(seen.shape, np.int16)
        ids = np.full((len(queries), beam), -1, np.int64)
        like = np.full(ids.shape, -np.inf, np.float32)
        done = np.ones(ids.shape, bool)
        new = entry
        while True:
            column = np.broadcast_to(np.arange(new.shape[1], dtype=np.int16), new.shape)
            fresh = (new >= 0) & ~seen[rows, new]
            mark[rows, new] = column
            fresh &= mark[rows, new] == column  # a point reached twice in one step counts once
            at, col = np.nonzero(fresh)
            seen[at, new[at, col]] = True
            score = np.full(new.shape, -np.inf, np.float32)
            score[at, col] = np.einsum("nd,nd->n", points[new[at, col]], queries[at])
            ids, like = np.concatenate([ids, new], 1), np.concatenate([like, score], 1)
            done = np.concatenate([done, ~fresh], 1)
            best = np.argpartition(-like, beam - 1, axis=1)[:, :beam]
            ids, like, done = (np.take_along_axis(x, best, 1) for x in (ids, like, done))
            open_ = np.where(done, -np.inf, like)
            if np.isneginf(open_).all():
                order = np.argsort(-like, axis=1)
                return np.where(np.isneginf(like), -1, ids)[rows, order], like[rows, order]
            pick = np.argpartition(-open_, min(4, beam) - 1, axis=1)[:, :4]
            chosen = np.where(np.isneginf(open_[rows, pick]), -1, ids[rows, pick])
            done[rows, pick] = True
            new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1)


def audited_beam(graph: SmallWorld, threshold: float, recall: float, samples: int = 256) -> int:
    """The smallest beam that finds enough points from queries placed exactly `threshold` away from them."""
    points, draw = graph.points, np.random.default_rng(7)
    chosen = draw.choice(len(points), min(samples, len(points)), replace=False)
    noise = draw.normal(size=(len(chosen), points.shape[1]))
    noise -= (noise * points[chosen]).sum(1, keepdims=True) * points[chosen]
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    queries = (threshold * points[chosen] + np.sqrt(1 - threshold ** 2) * noise).astype(np.float32)
    beam = 16
    while beam < len(points):
        found, like = graph.search(queries, graph.entries(queries, beam), beam)
        hit = (found == chosen[:, None]).any(1) | (like[:, -1] >= threshold - 1e-3)  # a beam full of links leads to a full comparison
        if hit.mean() >= recall:
            return beam
        beam *= 2
    return len(points)


def _links(graph: SmallWorld, points: np.ndarray, queries: np.ndarray, threshold: float, beam: int):
    """Yields pairs of query row and point with a cosine of threshold or more, a group of queries at a time.

    A beam that holds nothing else may have missed links; such queries are compared with all points.
    """
    entries = graph.entries(queries.astype(np.float32), beam)
    for at in range(0, len(queries), GROUP):
        asked = queries[at:at + GROUP]
        ids, like = graph.search(asked.astype(np.float32), entries[at:at + GROUP], min(beam, len(points)))
        full = like[:, -1] >= threshold - 1e-4
        row, col = np.nonzero((like >= threshold - 1e-4) & (ids >= 0) & ~full[:, None])
        found = ids[row, col]
        good = np.einsum("nd,nd->n", asked[row], points[found]) >= threshold
        yield at + row[good], found[good]
        crowded = np.flatnonzero(full)
        for k in range(0, len(crowded), 64):
            row, found = np.nonzero(asked[crowded[k:k + 64]] @ points.T >= threshold)
            yield at + crowded[k + row], found


def _local_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids, and for each the smallest id that the links reach."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = place[:len(a)], place[len(a):]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
    return nodes, nodes[root]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding",
                           recall: float = 0.98, shard_rows: int = 65536, query_rows: int = 16384) -> DataFrame:
    """vec_id, n_links, component_id and kept for every id of vectors.

    Vectors link if their cosine, in double precision, is threshold or more.  Every shard of about
    shard_rows vectors gets a graph, and every vector is searched in every shard.  A shard's beam is
    doubled until an audit against planted neighbours reaches `recall`; queries whose beam holds only
    links are compared with the whole shard.  Equal vectors are searched once and counted as often as
    they occur.  Each search returns a count per query and one edge per linked
    vector to the smallest of its local group, never all pairs.  Null, zero and non-finite vectors
    link with nothing; ids that repeat count once, with their largest vector.
    """
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "vector-links")
    one_per_id(vectors, vec_id, embedding).filter("exists(vector, x -> x != 0)").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    members = rows.select("id", F.xxhash64("vector").alias("one"), F.hash("vector").alias("two"))
    members.groupBy("one", "two").agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    rows.join(copies.select("id", "copies"), "id").write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    def unit(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, ["a", "b", "n"])
        (ids, points), (query_ids, asked) = matrix(left), matrix(right)
        times = left.sort_by("id")["copies"].to_numpy()
        points, asked = unit(points), unit(asked)
        graph = SmallWorld(points.astype(np.float32))
        count, edges = np.zeros(len(asked), np.int64), [(np.zeros(0, np.int64),) * 2]
        for row, at in _links(graph, points, asked, threshold, audited_beam(graph, threshold, recall)):
            other = query_ids[row] != ids[at]
            row, at = row[other], at[other]
            np.add.at(count, row, times[at])
            edges.append(_local_groups(query_ids[row], ids[at]))
        nodes, roots = _local_groups(*(np.concatenate(x) for x in zip(*edges)))
        place = np.minimum(np.searchsorted(query_ids, nodes), len(query_ids) - 1)
        return pa.table([pa.array(nodes), pa.array(roots), pa.array(np.where(query_ids[place] == nodes, count[place], 0))], ["a", "b", "n"])

    search_blocks(points, points, query_rows, shard_rows, search, "a long, b long, n long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    (copies.join(counts, "id", "left").join(groups, "id", "left")
     .select("one", "two", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
     .write.parquet(f"{folder}/counted"))
    linked = members.join(spark.read.parquet(f"{folder}/counted"), ["one", "two"]).select(F.col("id").alias("vec_id"), "n_links", "component")
    return (vectors.select(F.col(vec_id).cast("long").alias("vec_id")).distinct().join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
