"""Credentials in texts: by known forms, and by how badly a tokenizer compresses them."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from channelscope.llm.batches import text_slices

# Known forms by kind: pattern, the group that must be long enough, and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = [*FORMS, "random"]
CANDIDATE = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{20,}+(?!\w)")
# What looks random but is public: digests with or without the name of their algorithm, identifiers in groups of
# hex digits, and numbers with separators.
PUBLIC = re.compile(r"""
    (?:(?:sha\d+|md5)[-=_])?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})
    |sha(?:256|384|512)-[A-Za-z0-9+/]+={0,2}
    |[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
    |[0-9+/_=-]+""", re.VERBOSE)
# Every secret holds one of these, and most texts hold none.
MARKS = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/_=\-]{20}"""
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary of a .tiktoken file; a worker process loads it once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def secret_spans(text: str, vocabulary: tiktoken.Encoding, max_ratio: float = 1.9) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every secret in a text, in order."""
    spans = [(m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(FORMS.values())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        if not PUBLIC.fullmatch(m[0]) and not any(start < m.end() and m.start() < end for start, _, end in known):
            if len(m[0]) <= max_ratio * len(vocabulary.encode_ordinary(m[0])):
                spans.append((m.start(), len(FORMS), m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, vocabulary_path: str, max_ratio: float = 1.9) -> DataFrame:
    """doc_id and spans (kind, start, end) of every row of docs (doc_id, text), by start and then kind.

    assign, access and hex are known forms (FORMS).  random is any other string of 20 or more letters, digits and
    +/_=- whose tokens hold max_ratio characters or fewer on average: a vocabulary learnt from text has long tokens
    for words and names of any language, but not for keys.  Public digests and identifiers (PUBLIC) and what overlaps a
    known form don't count.  Places are code points, ends exclusive.  vocabulary_path names a .tiktoken file
    that every executor can read.  Null and empty texts have no spans; every row gives one row, repeated rows and null
    ids included; other columns are ignored.  No row is shuffled, and whole texts are searched.
    """
    kinds = pa.array(KINDS)

    def run(batches):
        vocabulary = load_ranks(vocabulary_path)
        for part in text_slices(batches):
            marked = pc.fill_null(pc.match_substring_regex(part.column("text"), MARKS), False).to_pylist()
            counts, rows = [0], []
            for i, found in enumerate(marked):
                if found:
                    rows += secret_spans(part.column("text")[i].as_py(), vocabulary, max_ratio)
                counts.append(len(rows))
            start, kind, end = (pa.array([r[k] for r in rows], pa.int32()) for k in range(3))
            spans = pa.StructArray.from_arrays([kinds.take(kind), start, end], ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
