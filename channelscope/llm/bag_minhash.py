"""Near-duplicate documents by weighted MinHash over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.batches import document_key, text_slices
from channelscope.llm.components import connected_components
from channelscope.llm.hash_filter import likely_matches
from channelscope.llm.words import mix, run_starts, shingle_hashes, words_of
from channelscope.session import fresh_folder

BANDS, ROWS = 16, 4
SLOT_BITS = 20
MARKS = 8
BEFORE = 8


def weighted_sets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of each text with their counts: (text number, hash, count)."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(hashes), 1), bool), (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[first], hashes[first], np.diff(first, append=len(hashes))


def signatures(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of `size` 64-bit values per text; equal values estimate weighted Jaccard.

    The weights of an element are divided into the levels [0, 1), [1, 2), [2, 4), [4, 8) and so on.
    Each level up to the element's count runs its own Poisson process with the level's width as
    rate.  A point has a time, a signature position and a weight inside its level, and counts only
    if that weight is below the element's count.  So texts that share weight share those points.
    A position keeps its earliest point.  Processes stop at a time by which all positions of a
    text are almost surely taken; texts with a position left over run again for longer.
    """
    top = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    levels = np.repeat(np.arange(len(counts)), top + 1)
    level = np.arange(len(levels)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low, width = np.where(level, 2.0 ** (level - 1), 0.0), np.where(level, 2.0 ** (level - 1), 1.0)
    who, limit = owner[levels], counts[levels].astype(float)
    seed = mix(hashes[levels] ^ mix(level.astype(np.uint64) + np.uint64(1)))
    weight = np.maximum(np.bincount(owner, weights=counts, minlength=texts), 1)
    best = np.full(texts * size, np.inf)
    value = np.zeros(texts * size, np.uint64)
    todo, until = np.bincount(owner, minlength=texts) > 0, (np.log(size) + 3) / weight
    while todo.any():
        live = np.flatnonzero(todo[who])
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            draw = mix(seed[live] + np.uint64(step * 0xD1342543DE82EF95 % 2 ** 64))
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / (size * width[live])
            keep = time < until[who[live]]
            live, time, draw = live[keep], time[keep], mix(draw[keep])
            inside = low[live] + width[live] * (draw >> np.uint64(32)).astype(float) / 2.0 ** 32 < limit[live]
            slot = who[live[inside]] * size + (draw[inside] % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, slot, time[inside])
            hit = best[slot] == time[inside]
            value[slot[hit]] = draw[inside][hit]
        todo &= np.isinf(best.reshape(texts, size)).any(1)
        until = np.where(todo, until * 2, until)
    return value.reshape(texts, size)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    if not len(a) or not len(b):
        return 0.0
    (x, m), (y, n) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(m[i], n[j]).sum())
    return both / (len(a) + len(b) - both)


def _sketches(keyed: DataFrame, shingle: int) -> DataFrame:
    """key, content (a digest of the word sequence; null without words) and the bands of the signature."""
    def run(batches):
        for part in text_slices(batches):
            words = words_of(part.column("text"))
            hashes, offsets = shingle_hashes(words, shingle)
            sign = signatures(*weighted_sets(hashes, offsets), part.num_rows).reshape(-1, BANDS, ROWS)
            bands = np.zeros(sign.shape[:2], np.uint64)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(31) + sign[:, :, k])
            count = np.diff(words.offsets)
            place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], count)
            parts = [np.bincount(words.owner(), weights=(mix(words.hashes + mix(place.astype(np.uint64) + np.uint64(k))) >> np.uint64(24)).astype(float), minlength=part.num_rows).astype(np.int64) for k in (1, 2)]
            none = count == 0
            content = pa.StructArray.from_arrays([pa.array(parts[0]), pa.array(parts[1]), pa.array(count.astype(np.int64))], ["a", "b", "words"], mask=pa.array(none))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("key"), content, flat], ["key", "content", "bands"])

    return keyed.mapInArrow(run, "key long, content struct<a:long,b:long,words:long>, bands array<long>")


def _verified(pairs: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose shingle multisets overlap by threshold or more."""
    def run(batches):
        for part in text_slices(batches, "text_a"):
            sides = [shingle_hashes(words_of(part.column(c)), shingle) for c in ("text_a", "text_b")]
            found = [overlap(*(h[o[i]:o[i + 1]] for h, o in sides)) >= threshold for i in range(part.num_rows)]
            yield part.select(["a", "b"]).filter(pa.array(found))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _occurrences(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; the second, third and later ones of a text hash differently.

    So the weighted Jaccard similarity of two texts is the plain one of these sets.
    """
    owner, hashes, counts = weighted_sets(*shingle_hashes(words_of(texts), shingle))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(owner, counts), mix(np.repeat(hashes, counts) + mix(nth.astype(np.uint64)))


def _rare_shingle_pairs(texts: DataFrame, folder: str, threshold: float, shingle: int) -> DataFrame:
    """All pairs (a, b) of texts (key, text, failed, component) that may reach threshold.

    Pairs within one component, and those where neither text has failed set, are left out.

    Shingles are ordered from rare to common.  Texts x and y, y no longer than x, that overlap by
    threshold share a shingle among the first (1 - t) |x| + 1 of x and the first
    (1 - 2t / (1 + t)) |y| + 1 of y.  What a family of texts has in common stands behind these if the
    family is less alike than threshold, so only texts that share something of their own meet.
    From the first one they share, both also have enough shingles left for the overlap of their sizes.
    Any order gives the same result; this one counts shingles in 2 ** SLOT_BITS slots.

    Copies of one text with edits of their own still meet by what they have in common.  So every text also has MARKS * 64
    bits, each the parity of its shingles with that slot.  Two texts differ in at least as many shingles as bits, and
    pairs that differ in too many for threshold are dropped as they meet.

    Alike texts share many of these shingles, but need to meet once.  So each shingle also carries the BEFORE rarer ones
    in front of it, and texts that share one of those do not meet here.  The rarest one they share always stays.
    """
    spark = texts.sparkSession

    def count(batches):
        for part in text_slices(batches):
            slots = np.sort(_occurrences(part.column("text"), shingle)[1] >> np.uint64(64 - SLOT_BITS))
            first = run_starts(slots)
            yield pa.RecordBatch.from_arrays([pa.array(slots[first].astype(np.int64)), pa.array(np.diff(first, append=len(slots)))], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << SLOT_BITS, np.int64)
    common[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = spark.sparkContext.broadcast(common)

    def rare(batches):
        for part in text_slices(batches):
            owner, hashes = _occurrences(part.column("text"), shingle)
            seen = shared.value[hashes >> np.uint64(64 - SLOT_BITS)]
            order = np.lexsort((hashes, seen, owner))
            hashes, seen = hashes[order], seen[order]
            size = np.bincount(owner, minlength=part.num_rows)
            place, whole = np.arange(len(owner)) - (np.cumsum(size) - size)[owner], size[owner]
            long, short = (whole - np.ceil(whole * t - 1e-9) for t in (threshold, 2 * threshold / (1 + threshold)))
            parity = np.bincount(owner * (64 * MARKS) + (hashes & np.uint64(64 * MARKS - 1)).astype(np.int64), minlength=part.num_rows * 64 * MARKS) & 1
            marks = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(part.num_rows, MARKS)
            keep = np.flatnonzero((place <= long) & (seen > 1))  # what stands in one text only leads to no other
            rows = part.select(["key", "failed", "component"]).take(pa.array(owner[keep]))
            at = np.arange(len(keep))
            ahead = np.minimum(at - np.searchsorted(owner[keep], owner[keep]), BEFORE)
            ends = np.cumsum(ahead)
            rarer = np.arange(ahead.sum()) + np.repeat(at - ends, ahead)
            before = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes[keep[rarer]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(hashes[keep].view(np.int64)), pa.array(whole[keep]), pa.array((whole - place)[keep]), pa.array((place <= short)[keep]), before,
                                              *[pa.array(marks[owner[keep], k]) for k in range(MARKS)]], ["key", "failed", "component", "value", "size", "rest", "early", "before", *bits])

    bits = [f"bits{k}" for k in range(MARKS)]
    schema = "key long, failed boolean, component long, value long, size long, rest long, early boolean, before array<long>" + "".join(f", {b} long" for b in bits)
    texts.select("key", "failed", "component", "text").mapInArrow(rare, schema).write.parquet(f"{folder}/rare")
    x = spark.read.parquet(f"{folder}/rare")
    y = x.filter("early").select("value", *[F.col(c).alias(f"{c}_y") for c in ("key", "failed", "component", "size", "rest", "before", *bits)])
    apart = " + ".join(f"bit_count({b} ^ {b}_y)" for b in bits)
    return (x.join(y, "value").filter(f"component != component_y and (failed or failed_y) and (size_y < size or size_y = size and key_y < key) and size_y >= {threshold}D * size - 1e-6"
                                        f" and least(rest, rest_y) >= {threshold / (1 + threshold)}D * (size + size_y) - 1e-6"
                                        f" and {apart} <= {(1 - threshold) / (1 + threshold)}D * (size + size_y) + 1e-6"
                                        " and not arrays_overlap(before, before_y)")
            .select(F.greatest("key", "key_y").alias("a"), F.least("key", "key_y").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """key, group_id, n_links and kept for every document of docs (doc_id, text).

    key is doc_id, or a hash of the text where doc_id is null.  group_id is the smallest key that
    links reach, and kept marks it.  Documents link if their multisets of word shingles overlap by
    threshold or more (weighted Jaccard), case and punctuation aside.  n_links counts the verified
    links a document takes part in, where copies of a word sequence link to their first one only.

    Copies are joined first, and only the first one is compared further.  Signatures are cut into
    bands.  Within a band bucket each text is compared with a leader, not with all others, so a
    bucket of thousands gives thousands of pairs and not millions.  A text unlike its leader may still be
    like others of the bucket, as in a large family that shares a template.  So the texts of such
    buckets are also compared with all those outside their group that share enough of their rare shingles.  A text without words links with nothing.  Rows that repeat a doc_id
    count as one document.  Only texts to be compared are shuffled, the others stay where they are.
    Every table that is joined to a possibly hot key is written first, so both
    sides come straight from a shuffle and adaptive execution can split that key over many tasks.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = docs.select(document_key().alias("key"), "text")
    sketches = written(_sketches(keyed, shingle), "sketches")
    first = written(sketches.filter("content is not null").groupBy("content").agg(F.min("key").alias("first")), "first")
    copies = sketches.select("key", "content").join(first, "content").filter("key != first").select(F.col("key").alias("a"), F.col("first").alias("b"))

    single = sketches.join(first.select(F.col("first").alias("key")), "key", "left_semi")
    entries = single.select("key", F.posexplode("bands").alias("band", "value"))
    rank = F.struct(F.xxhash64("key", F.col("band") % 2).alias("rank"), "key")
    leaders = written(entries.groupBy("band", "value").agg(F.min(rank).alias("leader"), F.count("*").alias("n")).filter("n > 1")
                      .select("band", "value", "n", F.col("leader.key").alias("leader")), "leaders")
    led = written(entries.join(leaders, ["band", "value"]).filter("key != leader")
                  .select("band", "value", "key", "n", F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b")), "led")
    pairs = written(led.select("a", "b").distinct(), "pairs")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        needed = written(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), f"{name}-keys")
        texts = written(likely_matches(keyed, needed).join(needed, "key", "left_semi").dropDuplicates(["key"]), f"{name}-texts")
        both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))
        return written(_verified(both, threshold, shingle), name)

    alike = compared(pairs, "alike")
    failed = written(led.filter("n > 2").join(alike, ["a", "b"], "left_anti").select("band", "value", "key"), "failed")
    unsettled = written(failed.select("band", "value").distinct(), "unsettled")
    known = written(copies.union(alike).distinct(), "known")
    joined = connected_components(known).withColumnRenamed("node", "key")
    members = written(led.join(unsettled, ["band", "value"], "left_semi").select("key").distinct()
                       .join(failed.select("key", F.lit(True).alias("failed")).distinct(), "key", "left").withColumn("failed", F.coalesce("failed", F.lit(False)))
                       .join(joined, "key", "left").withColumn("component", F.coalesce("component", "key")), "members")
    again = written(likely_matches(keyed, members).join(members, "key").dropDuplicates(["key"]), "again")
    further = written(_rare_shingle_pairs(again, folder, threshold, shingle).join(pairs, ["a", "b"], "left_anti"), "further")
    links = written(known.union(compared(further, "further-alike")).distinct(), "links")
    groups = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("n_links"))
    return (sketches.select("key").distinct().join(groups.withColumnRenamed("node", "key"), "key", "left").join(degree, "key", "left")
            .select("key", F.coalesce("component", "key").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.col("key") == F.col("group_id")))
