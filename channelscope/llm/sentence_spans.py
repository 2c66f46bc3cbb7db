"""Removal of passages that repeat across documents, by hashes of runs of sentences and of shorter units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.llm.batches import document_key, text_slices
from channelscope.llm.hash_filter import HashFilter
from channelscope.llm.words import BASE, BASE_INVERSE, SPACE_BYTES, Words, mix, powers, split_words, text_bytes
from channelscope.session import fresh_folder

NEWLINE, STOPS = 10, np.frombuffer(b".!?", np.uint8)
WINDOW = 8


def sentences(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """The numbers of the words that begin a sentence, and all words.

    A sentence ends at a word that closes with a stop, or at a line break.
    """
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets, ~SPACE_BYTES)
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), words
    inside = ~SPACE_BYTES[data]
    last_byte = np.maximum.accumulate(np.where(inside, np.arange(len(data)), 0))
    begins = np.zeros(n, bool)
    begins[1:] = np.isin(data[last_byte[words.starts[1:] - 1]], STOPS)
    lines = np.cumsum(data == NEWLINE)[words.starts]
    begins[1:] |= lines[1:] != lines[:-1]
    begins[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    return np.flatnonzero(begins), words


def units(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Word numbers that divide sentences into units of at most WINDOW words.

    Every WINDOW consecutive words hold a division: the start of a sentence, or else the word with the
    smallest hash.  So a passage is divided alike wherever it stands, but for a few words at its ends.
    """
    rank = mix(hashes) | np.uint64(1)
    rank[first] = 0
    begins = np.zeros(len(hashes), bool)
    begins[first] = True
    if len(hashes) >= WINDOW:
        begins[np.lib.stride_tricks.sliding_window_view(rank, WINDOW).argmin(1) + np.arange(len(hashes) - WINDOW + 1)] = True
    return np.flatnonzero(begins)


def word_runs(first: np.ndarray, words: Words, run: int, min_words: int):
    """Every shortest run of `run` or more parts with min_words or more, from each start and to each end.

    Parts begin at the words `first`.  Gives the text number, the run's first word within the text
    and the one after its last, and its hash.
    """
    offsets, hashes = np.searchsorted(first, words.offsets), words.hashes
    count = np.diff(offsets)
    owner = np.repeat(np.arange(len(count)), count)
    low, high = np.repeat(offsets[:-1], count), np.repeat(offsets[1:], count)
    bounds, place = np.append(first, len(hashes)), np.arange(len(first))
    ahead = np.maximum(place + run, np.searchsorted(bounds, bounds[:-1] + min_words))
    behind = np.minimum(place + 1 - run, np.searchsorted(bounds, bounds[1:] - min_words, side="right") - 1)
    starts = np.concatenate([place[ahead <= high], behind[behind >= low]])
    ends = np.concatenate([ahead[ahead <= high], place[behind >= low] + 1])
    both = np.sort(starts.astype(np.uint64) << np.uint64(32) | ends.astype(np.uint64))
    both = both[np.diff(both, prepend=np.uint64(2 ** 64 - 1)) != 0]
    starts, ends = (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(2 ** 32 - 1)).astype(np.int64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes)), dtype=np.uint64)])
    sums = (total[bounds[ends]] - total[bounds[starts]]) * powers(BASE_INVERSE, len(hashes) + 1)[bounds[starts]]
    begin = bounds[low[starts]]
    return owner[starts], bounds[starts] - begin, bounds[ends] - begin, mix(sums)


def drop_repeated_spans(docs: DataFrame, run: int = 3, min_words: int = 15, passage: int = 25) -> DataFrame:
    """docs with all words removed from text that a repeated run covers, but for the run's first place.

    A run is `run` consecutive sentences, longer where they hold fewer than min_words words, so that
    short stock phrases stay.  `passage` words or more also make a run if they begin and end at the
    units of sentences.  So of every repeated passage of passage + 3 * WINDOW words, however few whole
    sentences it holds, all but fewer than WINDOW words at each end go.  White space inside a run does not matter.
    The first place is the one with the smallest doc_id, then the earliest.  All columns stay as they are but text;
    the new column removed_sentences counts the sentences that lost words, and replaces one of that name.  An emptied
    text becomes "", null stays null, and rows that repeat a doc_id count as one document.

    All runs are counted by their hash alone.  Only those that may repeat are then gathered with their places,
    through a filter that every task holds.  They are reduced to one first place per hash and written before they are joined
    back.  Both sides of that join then come straight from a shuffle, so adaptive execution can split a
    passage that a third of all documents share over many tasks.
    """
    rest = [c for c in docs.columns if c not in ("text", "removed_sentences")]
    keyed = docs.select(document_key().alias("key"), "text")
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "repeated-spans")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def runs_of(texts: pa.Array) -> list[np.ndarray]:
        first, words = sentences(texts)
        both = word_runs(first, words, run, min_words), word_runs(units(first, words.hashes), words, 1, passage)
        return [np.concatenate(x) for x in zip(*both)]

    def hashes(batches):
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(runs_of(part.column("text"))[3].view(np.int64))], ["value"])

    repeated = written(keyed.select("text").mapInArrow(hashes, "value long").groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value"), "repeated")
    shared = spark.sparkContext.broadcast(HashFilter(repeated))

    def places(batches):
        for part in text_slices(batches):
            owner, start, end, value = runs_of(part.column("text"))
            kept = np.flatnonzero(shared.value.maybe(value))
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(owner[kept])), pa.array(value[kept].view(np.int64)), pa.array(start[kept].astype(np.int32)), pa.array(end[kept].astype(np.int32))],
                ["key", "value", "start", "end"])

    runs = written(keyed.mapInArrow(places, "key long, value long, start int, end int"), "runs")
    place = F.struct("key", "start")
    firsts = written(runs.groupBy("value").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last").select("value", "first"), "firsts")
    covered = (runs.join(firsts, "value").filter(place != F.col("first"))
               .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        for part in text_slices(batches):
            texts = part.column("text")
            first, words = sentences(texts)
            data, text_offsets = text_bytes(texts)
            kept, removed = texts.to_pylist(), np.zeros(part.num_rows, np.int32)
            for i, spans in enumerate(part.column("spans").to_pylist()):
                if spans and kept[i] is not None:
                    low, high = words.offsets[i:i + 2]
                    gone = np.zeros(high - low, bool)
                    for s in spans:
                        gone[s["start"]:s["end"]] = True
                    turns = np.append(0, np.flatnonzero(np.diff(gone)) + 1)
                    edges = np.append(words.starts[low + turns], text_offsets[i + 1])
                    kept[i] = b"".join(data[a:b].tobytes() for a, b, g in zip(edges[:-1], edges[1:], gone[turns]) if not g).decode().rstrip()
                    begins = first[np.searchsorted(first, low):np.searchsorted(first, high)] - low
                    removed[i] = np.logical_or.reduceat(gone, begins).sum()
            yield pa.RecordBatch.from_arrays([part.column("rest"), pa.array(kept, pa.string()), pa.array(removed)], ["rest", "text", "removed"])

    whole = docs.select(document_key().alias("key"), "text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest")).join(covered, "key", "left").select("rest", "text", "spans")
    out = whole.mapInArrow(cut, T.StructType([whole.schema["rest"]]).add("text", "string").add("removed", "integer"))
    return out.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns if c != "removed_sentences"],
                      F.col("removed").alias("removed_sentences"))
