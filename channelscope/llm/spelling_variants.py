"""Spelling variants of words, found by k-d trees over letter counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.session import fresh_folder

WORD = r"[A-Za-zÀ-ÿ]+"
LEAF_WORDS = 64
# A tree is a leaf number, or (letter, limit, tree of words with at most limit of it, tree of words with more).
Tree = int | tuple[int, int, "Tree", "Tree"]


def words_of_documents(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in the texts, with A-Z in lower case; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter.  Rare letters share one of the 128 columns."""
    place = np.where(codes < 128, codes, codes % 96).astype(np.int64) + np.arange(len(codes))[:, None] * 128
    return np.bincount(place.ravel(), minlength=len(codes) * 128).reshape(len(codes), 128)


def plant(counts: np.ndarray, size: int) -> tuple[Tree, list[np.ndarray]]:
    """A tree whose leaves hold at most size rows each, unless those are all equal, and the rows of each leaf."""
    leaves: list[np.ndarray] = []

    def grow(rows: np.ndarray) -> Tree:
        spread = counts[rows].var(0) if len(rows) > size else np.zeros(1)
        if not spread.any():
            leaves.append(rows)
            return len(leaves) - 1
        letter = int(spread.argmax())
        held = counts[rows, letter]
        limit = int(np.median(held))
        limit -= limit == held.max()
        return letter, limit, grow(rows[held <= limit]), grow(rows[held > limit])

    return grow(np.arange(len(counts))), leaves


def reached(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves and the rows of counts that may have a partner there.

    A partner has at most `more` letters that the row lacks and lacks at most `fewer` of its letters.
    The walk adds up, letter by letter, how far each row lies outside a node's box, and drops it beyond that.
    """
    none = np.zeros(len(counts), np.int64)
    stack = [(tree, np.arange(len(counts)), none, none, {})]
    while stack:
        node, rows, lacks, spares, box = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, limit, less, above = node
        held, (low, high) = counts[rows, letter], box.get(letter, (0, 1 << 40))
        need = lacks + np.maximum(limit + 1 - held, 0) - np.maximum(low - held, 0)
        over = spares + np.maximum(held - limit, 0) - np.maximum(held - high, 0)
        fits = need <= more
        stack.append((above, rows[fits], need[fits], spares[fits], box | {letter: (limit + 1, high)}))
        fits = over <= fewer
        stack.append((less, rows[fits], lacks[fits], over[fits], box | {letter: (low, limit)}))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of the same length differ in exactly one place."""
    return (a != b).sum(1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer word is the shorter one with one letter put in."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= short.shape[1]


def near_pairs(points: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of asked and of points that are one edit apart.

    points are words of one length as code points; asked has words of that length or one less.  A replaced letter
    moves two counts by one, and an inserted letter moves one, so the squared distance of counts is 2 or 1.
    """
    same = asked.shape[1] == points.shape[1]
    counts, wanted = letter_counts(points), letter_counts(asked)
    tree, leaves = plant(counts, LEAF_WORDS)
    used = counts.any(0) | wanted.any(0)
    alone = len(np.unique(np.concatenate([points.ravel(), asked.ravel()]))) == used.sum()
    kind = np.float32 if points.shape[1] < 2000 else np.float64  # both hold such counts exactly
    a, b = wanted[:, used].astype(kind), counts[:, used].astype(kind)
    a_size, b_size = (a * a).sum(1), (b * b).sum(1)
    for leaf, rows in reached(tree, wanted, 1, int(same)):
        held = leaves[leaf]
        apart = a_size[rows][:, None] + b_size[held] - 2 * (a[rows] @ b[held].T)
        # Letters that share a column may replace each other without moving a count.
        row, col = np.nonzero(apart == 1 + same if alone else apart <= 1 + same)
        row, col = rows[row], held[col]
        good = (one_replaced if same else one_inserted)(asked[row], points[col])
        yield row[good], col[good]


def _shards(words: DataFrame, shard_words: int, sample_words: int) -> dict[int, Tree]:
    """For each length with more than shard_words words, a tree that deals them to leaves of about that size.

    It is fitted on at most about sample_words words of all lengths together; every word is dealt by it.
    """
    sizes = {r.length: r.n for r in words.groupBy("length").agg(F.count("*").alias("n")).filter(F.col("n") > shard_words).collect()}
    if not sizes:
        return {}
    share = min(1.0, sample_words / sum(sizes.values()))
    chosen = (words.filter(F.col("length").isin(list(sizes))).filter(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)))
              .select("length", "word").toArrow())
    trees = {}
    for length, n in sizes.items():
        sample = chosen.filter(pc.equal(chosen["length"], length))["word"].to_pylist()
        if sample:
            trees[length] = plant(letter_counts(code_points(sample)), max(1, len(sample) * shard_words // n))[0]
    return trees


def near_words(words: DataFrame, shard_words: int = 16384, sample_words: int = 200_000) -> DataFrame:
    """word, n_near, near and near_n for every word of words (word, n) that has a near word.

    Words are near if one letter inserted, deleted or replaced turns one into the other.  near is
    the near word of largest n, ties to the smallest in code-point order, near_n its n, and n_near counts all near words.

    Each length has its own words, dealt to shards by the leaves of a k-d tree over letter counts.
    A word visits those shards of its own and the next length whose box lies within one edit, and finds its
    partners there through a tree of the shard's words.  Each pair of words meets in one shard only.
    """
    words = words.select("word", "n", F.length("word").alias("length"))
    trees = _shards(words, shard_words, sample_words)

    def deal(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for length in table["length"].unique().to_pylist():
                part = table.filter(pc.equal(table["length"], length)).select(["word", "n"]).combine_chunks()
                counts = letter_counts(code_points(part["word"].to_pylist()))
                home = np.zeros(len(part), np.int64)
                for leaf, rows in reached(trees.get(length, 0), counts, 0, 0):
                    home[rows] = leaf
                for target, fewer in ((length, 1), (length + 1, 0)):
                    for leaf, rows in reached(trees.get(target, 0), counts, 1, fewer):
                        own = (home[rows] == leaf) & (target == length)
                        sent = part.take(pa.array(rows)).append_column("own", pa.array(own))
                        sent = sent.append_column("target", pa.array(np.full(len(rows), target, np.int32)))
                        yield from sent.append_column("shard", pa.array(np.full(len(rows), leaf, np.int32))).to_batches()

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()  # so the best partner is the first
        size, target = pc.utf8_length(table["word"]).to_numpy(), table["target"][0].as_py()
        own, text = np.flatnonzero(table["own"].to_numpy()), table["word"].to_pylist()
        best, found = np.full(len(table), len(table)), np.zeros(len(table), np.int64)
        points = code_points([text[i] for i in own]) if len(own) else None
        for length in (target, target - 1):
            asked = np.flatnonzero(size == length)
            if points is None or not len(asked):
                continue
            for a, b in near_pairs(points, code_points([text[i] for i in asked])):
                a, b = asked[a], own[b]
                for x, y in ((a, b), (b, a))[:1 if length == target else 2]:  # words of one length ask for each other
                    np.minimum.at(best, x, y)
                    np.add.at(found, x, 1)
        hit = np.flatnonzero(found)
        near = table.take(pa.array(best[hit]))
        return pa.table([table["word"].take(pa.array(hit)), pa.array(found[hit]), near["word"], near["n"]], ["word", "n_near", "near", "near_n"])

    dealt = words.mapInArrow(deal, "word string, n long, own boolean, target int, shard int")
    parts = dealt.groupBy("target", "shard").applyInArrow(search, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select("word", "n_near", "first.near", (-F.col("first.less")).alias("near_n"))


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, **search) -> DataFrame:
    """word, form, root, n, n_near and form_n for every distinct word of words (word, one row per occurrence).

    Only words of min_letters letters and min_count occurrences (n) take part; null and shorter ones do not.  form
    is the most frequent near word if that is at least ratio times as frequent, and null otherwise.  root
    follows forms to the last one, so all variants of a word share it; a word without a form is its own root.  Other
    columns are ignored, and an empty table gives an empty result.  Occurrences are summed in each task before the
    shuffle.  Each step is written below the shared folder, so a lost executor repeats one step at most.
    """
    spark, folder = words.sparkSession, fresh_folder(words.sparkSession, "spelling-variants")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    counted = written(counted, "words")
    formed = written(counted.join(near_words(counted, **search), "word", "left").withColumn("is_form", F.coalesce(F.col("near_n") >= ratio * F.col("n"), F.lit(False)))
                     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("near")).alias("form"),
                             F.when(F.col("is_form"), F.col("near_n")).alias("form_n")), "forms")
    # Every step doubles the way to the root.  Each form is more frequent than the word before, so no way is long.
    roots, step, moved = formed.filter("form is not null").select("word", F.col("form").alias("root")), 0, True
    while moved:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = written(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), f"roots-{step}")
        moved, roots, step = not roots.filter("moved").isEmpty(), roots.drop("moved"), step + 1
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
