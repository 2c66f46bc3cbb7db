"""Packing of tokenised documents into training windows of a fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from channelscope.llm.batches import text_slices
from channelscope.llm.tokens import load_tokenizer

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
PACK_SLICE = 2 << 20  # bytes of text taken at once; a task holds its open windows besides


class WindowPacker:
    """Places pieces online by the sum-of-squares rule.

    count[h] is the number of open windows filled to level h.  A piece goes to the level, or the
    new window, that makes the sum of squared counts smallest afterwards.  That keeps windows
    spread over many levels, so that later pieces find an exact fit.
    """

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def level(self, length: int) -> int:
        """The fill level to place a piece of this length on; 0 opens a new window."""
        before, after = self.count[:self.size + 1 - length], self.count[length:]
        change = 2 * (after - before) + 2
        change[0] -= 1  # no window leaves level 0
        change[-1] -= 1  # a full window is no longer counted
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Add a piece; returns the pieces of its window if that is full now."""
        at = self.level(length)
        window = self.open[at].pop() if at else []
        self.count[at] -= at > 0
        window.append(piece)
        if at + length == self.size:
            return window
        self.count[at + length] += 1
        self.open.setdefault(at + length, []).append(window)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all windows still open, fullest windows first."""
        return [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]


def cut(pieces: list[tuple], size: int) -> list[list[tuple]]:
    """Lay pieces end to end and cut them into full windows; what is left is cut at powers of two.

    A piece is (document, start, ids, tokens of the document).
    """
    left, windows = sum(len(p[2]) for p in pieces), []
    pieces = pieces[::-1]
    while left:
        room = size if left >= size else 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            doc, start, ids, tokens = pieces.pop()
            if len(ids) > room:
                pieces.append((doc, start + room, ids[room:], tokens))
                ids = ids[:room]
            window.append((doc, start, ids, tokens))
            room -= len(ids)
        windows.append(window)
    return windows


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = 2048, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, start, ids, doc_tokens, sequence_id and offset.

    A document is its token ids and end_id.  ids holds the piece as little-endian unsigned 32-bit
    integers, ready for a training file; start counts the document's ids before it and offset the
    sequence's.  Documents of a window or more fill whole windows first; the remainder is placed
    by the sum-of-squares rule.  Windows still open at the end of a task are laid end to end and
    cut again, the last one at powers of two, so no sequence is padded.  Each task packs its own
    share of the rows, nothing is shuffled, and sequence ids carry the task's number.  A null text
    is empty and leaves only end_id.
    """
    def run(batches):
        tokenizer, packer = load_tokenizer(tokenizer_path), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows):
            nonlocal sequence
            columns = [[] for _ in range(6)]
            for pieces in windows:
                offset = 0
                for doc, start, ids, tokens in pieces:
                    for column, value in zip(columns, (doc, start, ids.tobytes(), tokens, sequence, offset)):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for part in text_slices(batches, slice_bytes=PACK_SLICE):
            full = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text"))):
                ids = np.append(ids, end_id).astype("<u4")
                whole = len(ids) // window * window
                full += [[(doc, at, ids[at:at + window], len(ids))] for at in range(0, whole, window)]
                if whole < len(ids):
                    done = packer.place((doc, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
                    if done:
                        full.append(done)
            yield rows(full)
        yield rows(cut(packer.rest(), window))

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(run, PIECES)
