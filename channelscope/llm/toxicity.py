"""Toxicity of documents by class-conditional Kneser-Ney models over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.llm.batches import text_slices
from channelscope.llm.words import Words, distinct, run_starts, words_of
from channelscope.session import fresh_folder

WORD_SLICE = 1 << 20
CONTEXT_BITS = 28
BUCKET_BITS = 10
HELD_PAIRS = 3 << 20
PRIOR = 10  # contexts that every word is taken to have besides those seen
SHARPNESS = 3  # how far the words likeliest toxic outweigh the others of a text
CLASSES = ("toxic", "ordinary")


@dataclass
class ToxicityModel:
    """words: sorted hashes of all words of the labelled texts, and how much likelier toxic each is than an unseen word.

    The amount is the difference of the log-likelihood ratios, below zero for ordinary words.  scale and shift turn a
    text's ratio into a score.
    """

    words: np.ndarray
    ratios: np.ndarray
    scale: float = 1.0
    shift: float = -5.0

    def score(self, ratio: np.ndarray) -> np.ndarray:
        """A probability of the toxic class."""
        return 1 / (1 + np.exp(-np.clip(self.scale * ratio + self.shift, -30, 30)))


def _contexts(words: Words) -> np.ndarray:
    """The hash of the word before each word; zero at the start of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[:len(words.hashes)]
    before[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
    return before


def _training_rows(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Labelled ids with their part in the fit: counted or, for every eighth, `tune`.  Copies of a text count once."""
    clean = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_labelled / max(clean.count(), 1)
    chosen = clean.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(share, 1) * (1 << 20)))
    texts = docs.select("doc_id", F.xxhash64("text").alias("content")).join(chosen, "doc_id")
    once = texts.groupBy("content").agg(F.min_by("toxic", "doc_id").alias("toxic"), F.min("doc_id").alias("doc_id"))
    return once.select("doc_id", "toxic", (F.pmod(F.xxhash64("content"), F.lit(8)) == 0).alias("tune"))


def _shared_key(word: str) -> Column:
    """The leading bits of a word's hash, which name it in the shared counts."""
    return F.shiftrightunsigned(word, CONTEXT_BITS)


def _dealt(pairs: np.ndarray) -> np.ndarray:
    """Pairs with a first part that depends on both words, so that a frequent word spreads over all buckets; its own inverse."""
    shift = np.uint64(CONTEXT_BITS - BUCKET_BITS)
    return pairs ^ (pairs >> shift) << np.uint64(64 - BUCKET_BITS)


def _packed(pairs: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its different pairs in seven bytes each; the bucket tells the eighth."""
    pairs = distinct(_dealt(pairs))
    buckets = np.arange(1 << BUCKET_BITS)
    ends = np.append(np.searchsorted(pairs, buckets.astype(np.uint64) << np.uint64(64 - BUCKET_BITS)), len(pairs))
    data = np.ascontiguousarray(pairs.view(np.uint8).reshape(-1, 8)[:, :7])
    packed = pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer((ends * 7).astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), packed], ["bucket", "pairs"])


def _shared_counts(docs: DataFrame) -> DataFrame:
    """key and shared: how many different words each word of all texts follows.

    A word and the one before it travel as one number, the leading bits of both hashes.
    """
    def run(batches):
        low, held = np.uint64(CONTEXT_BITS), np.zeros(0, np.uint64)
        for part in text_slices(batches, slice_bytes=WORD_SLICE):
            words = words_of(part.column("text"))
            held = np.concatenate([held, distinct(words.hashes >> low << low | _contexts(words) >> np.uint64(64 - CONTEXT_BITS))])
            if len(held) > HELD_PAIRS:
                yield _packed(held)
                held = held[:0].copy()
        yield _packed(held)

    def count(table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(table["pairs"].to_pylist()), np.uint8).reshape(-1, 7)
        pairs = np.full((len(data), 8), table["bucket"][0].as_py() >> (BUCKET_BITS - 8), np.uint8)
        pairs[:, :7] = data
        keys = np.sort(_dealt(distinct(pairs.view(np.uint64).ravel()))) >> np.uint64(CONTEXT_BITS)
        first = run_starts(keys)
        return pa.table([pa.array(keys[first].view(np.int64)), pa.array(np.diff(np.append(first, len(keys))))], ["key", "shared"])

    buckets = docs.select("text").mapInArrow(run, "bucket int, pairs binary").filter("length(pairs) > 0").groupBy("bucket")
    return buckets.applyInArrow(count, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))


def _class_counts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Per word: how many different words it follows in toxic and in ordinary texts of rows (doc_id, toxic)."""
    def run(batches):
        for part in text_slices(batches, slice_bytes=WORD_SLICE):
            words = words_of(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[words.owner()] == 1
            before = (_contexts(words) >> np.uint64(33)).astype(np.int64) * 2 + toxic
            order = np.lexsort((before, words.hashes))
            hashes, before = words.hashes[order], before[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (before[1:] != before[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(before[new].astype(np.uint32).view(np.int32))], ["word", "before"])

    texts = docs.join(F.broadcast(rows.select("doc_id", "toxic")), "doc_id").select("text", "toxic")
    return (texts.mapInArrow(run, "word long, before int").distinct().groupBy("word")
            .agg(F.expr("count_if(before & 1 = 1)").alias("toxic"), F.expr("count_if(before & 1 = 0)").alias("ordinary")))


def discounts(counts: dict[int, int]) -> list[float]:
    """What to subtract from counts of 0, 1, 2 and 3 or more, from how many words have a count of 1 to 4."""
    n = [counts.get(k, 0) + 1 for k in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1])
    return [0.0] + [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3)]


def _ratios(counts: DataFrame, all_shared: int, all_words: int) -> DataFrame:
    """word and ratio: the log-likelihood ratio of each word less that of an unseen one; no rows without both classes."""
    low = counts.groupBy(*[F.least(c, F.lit(5)).alias(c) for c in CLASSES]).agg(F.count("*").alias("n"), *[F.sum(c).alias(f"{c}_all") for c in CLASSES]).collect()
    both = all(sum(r[f"{c}_all"] for r in low) for c in CLASSES)
    likely, free = {}, {}
    for c in CLASSES:
        less = discounts({k: sum(r.n for r in low if r[c] == k) for k in range(1, 5)})
        total = max(sum(r[f"{c}_all"] for r in low), 1)
        free[c] = max(sum(r.n * less[min(r[c], 3)] for r in low) / total, 1e-9)
        taken = f"element_at(array({', '.join(f'{x}D' for x in less)}), cast(least({c}, 3) + 1 as int))"
        likely[c] = f"(({c} - {taken}) / {total}D + {free[c]}D * (shared + {PRIOR}) / {all_shared + PRIOR * all_words}D)"
    unseen = float(np.log(free["toxic"] / free["ordinary"]))
    return counts.select("word", F.expr(f"ln({likely['toxic']}) - ln({likely['ordinary']}) - ({unseen}D)").alias("ratio")).filter(F.lit(both))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000) -> ToxicityModel:
    """Fit on docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    A class gives a word the share of contexts, that is different words before it, that it has among
    the contexts of all words of the class, less a discount for low counts.  The mass that the discounts
    free is spread by shared backoff counts from every text of docs.  So a word that fills one text or a
    family of copies counts little, and rare words are judged by how rare they are everywhere.

    At most about max_labelled labelled documents take part, drawn by a hash of doc_id; with them, the words of the
    model are bounded.  No word is left out for being rare or ordinary.  Every eighth
    labelled text is not counted but used to turn ratios into probabilities.  Copies of a text count once.  Rows with
    null labels take no part; without both classes every score is low.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "toxicity")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    rows = written(_training_rows(docs, labels, max_labelled), "rows")
    shared = written(_shared_counts(docs), "shared")
    everywhere = shared.agg(F.coalesce(F.sum("shared"), F.lit(0)).alias("contexts"), F.count("*").alias("words")).first()
    counts = written(_class_counts(docs, rows.filter("not tune")).withColumn("key", _shared_key("word")).join(shared, "key"), "counts")
    known = _ratios(counts, everywhere.contexts, everywhere.words).toArrow().sort_by("word")
    words = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    model = ToxicityModel(words[order], known["ratio"].to_numpy()[order])
    tuning = docs.join(F.broadcast(rows.filter("tune")), "doc_id").select("doc_id", "text", "toxic")
    judged = score_toxicity(tuning, model, keep=("toxic",)).select("ratio", "toxic").toArrow()
    return _calibrate(model, judged["ratio"].to_numpy(), judged["toxic"].to_numpy().astype(float))


def _calibrate(model: ToxicityModel, ratio: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Logistic regression of the label on the ratio, by Newton's method."""
    if not len(toxic) or toxic.min() == toxic.max() or not ratio.any():
        return model
    rows, weights = np.stack([ratio, np.ones(len(ratio))], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        weights += np.linalg.solve(curve, rows.T @ (toxic - p) - 1e-2 * weights)
    return ToxicityModel(model.words, model.ratios, float(weights[0]), float(weights[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ratio and score of every row, and the columns in keep.

    Every word of a text counts by its toxic less its ordinary log-likelihood, an unseen one by what both classes back off to.
    ratio is their soft maximum, ln(1 + sum of exp(SHARPNESS * word)) / SHARPNESS, so a long text can't hide a few toxic
    words.  score is the probability that goes with it.  Null and empty texts have ratio 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(f"`{c}`") for c in dict.fromkeys(["text", *keep])])

    def run(batches):
        known = shared.value
        weights = np.exp(SHARPNESS * np.append(known.ratios, 0.0))
        for part in text_slices(batches, slice_bytes=WORD_SLICE):
            words = words_of(part.column("text"))
            place = np.searchsorted(known.words, words.hashes)
            seen = np.append(known.words, np.uint64(0))[place] == words.hashes
            weight = weights[np.where(seen, place, len(known.words))]
            ratio = np.log1p(np.bincount(words.owner(), weights=weight, minlength=part.num_rows)) / SHARPNESS
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *[part.column(c) for c in keep], pa.array(ratio.astype(float)), pa.array(known.score(ratio))],
                                             ["doc_id", *keep, "ratio", "score"])

    return chosen.mapInArrow(run, T.StructType([chosen.schema[c] for c in ("doc_id", *keep)]).add("ratio", "double").add("score", "double"))
