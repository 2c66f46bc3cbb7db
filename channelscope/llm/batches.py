"""Arrow batches in bounded slices, and documents with a key that is never null."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20  # arrays over the bytes and words of a slice take some fifty times as much


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about slice_bytes of text, so a task's memory does not follow text lengths.

    A single text longer than slice_bytes makes a slice of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + slice_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
        pa.default_memory_pool().release_unused()


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """doc_id, or a hash of the text where it is null, so that keyed joins lose no row."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
