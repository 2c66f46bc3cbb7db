"""Language of documents and of the spans inside them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.batches import text_slices
from channelscope.llm.words import letter_bytes

BUCKETS = 1 << 17
# First code points of ranges that one script fills, and that script.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Indic"), (0x0E00, "Thai"),
    (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


def _grams(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes that end at each position."""
    wide = np.concatenate([np.full(2, 32, np.uint8), data]).astype(np.uint32)
    joined = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(15)


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script number of each word, from the code point of its first letter."""
    at = np.minimum(starts[:, None] + np.arange(3), len(data) - 1)
    a, b, c = data[at].astype(np.int64).T
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63))
    number = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    script = number[np.searchsorted([p for p, _ in SCRIPT_RANGES], point, side="right") - 1]
    return np.where(a >= 0xF0, SCRIPTS.index("Other"), script)


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


@dataclass
class LanguageModel:
    """languages; grams: log probability per language and bucket; scripts: which languages use which script."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def fit_language_model(labelled: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn character statistics from every row with a language.

    Tasks count three-byte grams and word scripts per language; Spark adds them up.  The driver
    receives at most BUCKETS sums per language, whatever the size of the corpus.
    """
    rows = labelled.filter(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def run(batches):
        for part in text_slices(batches):
            langs = part.column("lang").dictionary_encode()
            data, offsets = letter_bytes(part.column("text"))
            owner = np.repeat(langs.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
            starts, _ = _word_bounds(data)
            keys = np.concatenate([owner * (2 * BUCKETS) + _grams(data),
                                   owner[starts] * (2 * BUCKETS) + BUCKETS + _word_scripts(data, starts)])
            counts = np.bincount(keys)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found // (2 * BUCKETS))), pa.array(found % (2 * BUCKETS)), pa.array(counts[found])],
                ["lang", "bucket", "n"])

    sums = (rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n")).toArrow())
    langs = sums["lang"].combine_chunks().dictionary_encode()
    languages = sorted(langs.dictionary.to_pylist())
    place = np.searchsorted(languages, langs.dictionary.to_pylist()) if languages else np.zeros(0, np.int64)
    counts = np.zeros((2 * BUCKETS, len(languages)))
    counts[sums["bucket"].to_numpy(), place[langs.indices.to_numpy()]] = sums["n"].to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:BUCKETS + len(SCRIPTS)]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).T.astype(np.float32, order="C"), scripts > 0.01 * scripts.sum(0))


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word: highest total score less a penalty for every switch within a text.

    All texts of a slice advance together, one word at a time.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    counts, first = np.diff(offsets)[order], offsets[:-1][order]
    back = np.zeros(scores.shape, np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    stay = np.arange(scores.shape[1], dtype=np.int16)
    alive = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), side="right")
    for step, n in enumerate(alive):
        at, now = first[:n] + step, total[:n]
        best = now.argmax(1)
        switched = now[np.arange(n), best][:, None] - penalty
        change = now < switched
        back[at] = np.where(change, best[:, None], stay)
        total[:n] = np.where(change, switched, now) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = first[:n] + step
        path[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and spans of every row.

    The script of a word leaves only languages seen in that script.  Viterbi then labels the
    words of a text, with a penalty for each switch, and runs of one label become spans (lang,
    words).  lang_pred is the language with the most letters, ties to the first by name, and score
    its share of them.  A text without letters, or null, is `und` with score 0 and no spans.  The
    model has a fixed number of buckets per language, so each task can hold it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        names, n = pa.array([*known.languages, "und"]), len(known.languages)
        for part in text_slices(batches, slice_bytes=12 << 20):
            data, text_offsets = letter_bytes(part.column("text"))
            starts, ends = _word_bounds(data)
            offsets = np.searchsorted(starts, text_offsets)
            if n and len(starts):
                grams = _grams(data)
                scores = np.stack([np.add.reduceat(known.grams[k][grams], starts) for k in range(n)], 1)
                allowed = known.scripts[_word_scripts(data, starts)]
                scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores.min() - 50)
                path = viterbi(scores, offsets, penalty)
            else:
                path = np.full(len(starts), n, np.int16)
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            letters = np.bincount(owner * (n + 1) + path, weights=ends - starts, minlength=part.num_rows * (n + 1)).reshape(-1, n + 1)
            total = letters.sum(1)
            lang = np.where(total > 0, letters.argmax(1), n)
            share = np.where(lang < n, letters.max(1) / np.maximum(total, 1), 0.0)
            new = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            spans = pa.StructArray.from_arrays([names.take(pa.array(path[new])), pa.array(np.diff(new, append=len(path)).astype(np.int32))], ["lang", "words"])
            bounds = pa.array(np.searchsorted(owner[new], np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), names.take(pa.array(lang)), pa.array(share), pa.ListArray.from_arrays(bounds, spans)],
                                             ["doc_id", "lang_pred", "score", "spans"])

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:int>>")
