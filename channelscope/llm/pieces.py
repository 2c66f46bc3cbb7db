"""Token ids of documents, and texts decoded from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from channelscope.llm.batches import text_slices
from channelscope.llm.tokens import TOKEN_SLICE, load_tokenizer


def encode_documents(docs: DataFrame, tokenizer_path: str, decode: bool = False, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """doc_id, ids (array of int) and, if asked for, decoded: the text that the library makes of the ids.

    tokenizer_path names a .json or .model file that every executor can read.  Whole texts are
    encoded without begin or end ids.  Each distinct chunk of a slice is segmented once and its
    ids are joined back by position, so memory is bounded by the slice, not by the corpus
    vocabulary, and no text is shuffled.  A null text counts as empty; every input row gives one
    row, repeated and null doc_id included.  Decoding needs a .model file.
    """
    def run(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for part in text_slices(batches, slice_bytes=TOKEN_SLICE):
            ids = tokenizer.encode(part.column("text"))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]
            if decode:
                columns.append(pa.array(tokenizer.decode(ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(run, schema)
