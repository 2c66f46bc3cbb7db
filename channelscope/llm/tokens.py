"""Token ids of whole texts, with each distinct chunk of a slice encoded once.

A slice's texts are cut at spaces that no token can cross.  The distinct chunks are encoded in
one call and their ids are joined back by position.  Texts where such a cut could change the
ids (runs of white space, special strings, rare characters) are encoded whole by the library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Bytes of text that share one table; larger slices repeat fewer chunks.
TOKEN_SLICE = 8 << 20
# Distinct chunks encoded in one call; as Python strings they take many times their bytes.
CALL_CHUNKS = 1 << 15
SPACE = r"[\s\x0b\x{85}\p{Z}]"
# Latin letters, digits, signs and line breaks: characters whose class is the same in every library.
PLAIN = r"^[\t\n\r\x20-\x7e\x{a1}-\x{24f}\x{2010}-\x{2027}\x{20ac}]*$"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\s\p{{L}}\p{{N}}]+")
WORD_END, CHUNK_END = "\x01", "\x02"


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[s:s + n] for every pair of starts and lengths, end to end."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else 256 upwards."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def mark_words(chunk: str) -> str:
    """The chunk in lower case with an end mark after each word; most chunks are one word and a stop."""
    chunk = chunk.lower()
    core = chunk.rstrip(".,;:!?")
    if core.isalpha():
        return core + WORD_END + (chunk[len(core):] + WORD_END if len(core) < len(chunk) else "")
    return WORD.sub(rf"\g<0>{WORD_END}", chunk)


class ChunkTable:
    """Encodes slices of texts; subclasses say how to cut them and how to encode distinct chunks."""

    def whole(self, texts: list[str]) -> list[list[int]]:
        """Ids by the library, for texts as they are."""
        raise NotImplementedError

    def awkward(self, texts: pa.Array) -> pa.Array:
        """True for texts that must be encoded whole."""
        raise NotImplementedError

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        return pc.split_pattern(texts, " ")

    def distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct chunks end to end, and how many each has."""
        raise NotImplementedError

    def _cut(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = self.awkward(texts).to_numpy(zero_copy_only=False)
        lists = self.chunks(texts.filter(pa.array(~odd)))
        coded = lists.flatten().dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False)
        none = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        calls = [self.distinct(coded.dictionary.slice(at, CALL_CHUNKS)) for at in range(0, len(coded.dictionary), CALL_CHUNKS)]
        values, lengths = map(np.concatenate, zip(none, *calls))
        bounds = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        rest = self.whole(texts.filter(pa.array(odd)).to_pylist()) if odd.any() else []
        return odd, rest, values, lengths, index, bounds - bounds[0]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        odd, rest, _, lengths, index, bounds = self._cut(texts)
        total = np.concatenate([[0], np.cumsum(lengths[index])]).astype(np.int64)
        out = np.zeros(len(odd), np.int64)
        out[~odd] = np.diff(total[bounds])
        out[odd] = [len(x) for x in rest]
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        odd, rest, values, lengths, index, bounds = self._cut(texts)
        starts = np.cumsum(lengths) - lengths
        # One text at a time: positions take many times the memory of the ids.
        easy = (gather(values, starts[own], lengths[own]) for own in (index[a:b] for a, b in zip(bounds[:-1], bounds[1:])))
        rest = iter(rest)
        return [np.array(next(rest), np.uint32) if x else next(easy) for x in odd]


class JsonTokenizer(ChunkTable):
    """A byte-level BPE tokenizer stored as .json, with the ids of the tokenizers library.

    Merging by lowest rank over the vocabulary gives the same ids as the merge list, since every
    vocabulary entry encodes to itself.  Two layouts have a chunk table: words with a leading
    space, and lower-cased words with an end mark.  Any other layout is encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        splits = json.dumps(spec["pre_tokenizer"])
        self.lower = bool(suffix) and "Lowercase" in json.dumps(spec["normalizer"]) and f'"{CONTRACTIONS}|[' in splits
        self.spaced = not suffix and spec["normalizer"] is None and spec["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if not (self.lower or self.spaced) or model["type"] != "BPE" or model.get("ignore_merges"):
            self.lower = self.spaced = False
            return
        byte, ranks = byte_alphabet(), {}
        for token, rank in model["vocab"].items():
            if token not in self.special:
                ends = bool(suffix) and token.endswith(suffix) and token != suffix
                core = token.removesuffix(suffix) if ends else token
                ranks[bytes(byte[c] for c in core) + WORD_END.encode() * ends] = rank
        self.end = ranks[CHUNK_END.encode()]
        e = CHUNK_END
        pattern = rf"{e}|[^{WORD_END}{e}\s]+{WORD_END}" if self.lower else (
            rf"{e}|{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}{e}]+|\s+(?![^\s{e}])|\s+")
        self.fast = tiktoken.Encoding("chunks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def whole(self, texts):
        return [x.ids for x in self.library.encode_batch(texts, add_special_tokens=False)]

    def awkward(self, texts):
        if not (self.lower or self.spaced):
            return pa.array(np.ones(len(texts), bool))
        odd = pc.invert(pc.match_substring_regex(texts, PLAIN))
        for special in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        return pc.or_(odd, pc.match_substring_regex(texts, rf"{SPACE} ({SPACE}|$)")) if self.spaced else odd

    def chunks(self, texts):
        return pc.split_pattern(pc.replace_substring(texts, " ", "\x00 ") if self.spaced else texts, "\x00" if self.spaced else " ")

    def distinct(self, chunks):
        chunks = chunks.to_pylist()
        if self.lower:
            chunks = [mark_words(c) for c in chunks]
        ids = self.fast.encode_to_numpy(CHUNK_END.join(chunks) + CHUNK_END, disallowed_special=())
        ends = np.flatnonzero(ids == self.end)
        return ids[ids != self.end].astype(np.uint32), np.diff(ends, prepend=-1) - 1


class PieceTokenizer(ChunkTable):
    """A SentencePiece model, with the ids of its library.

    Each space becomes a marker.  Where no piece holds a marker after another character, every
    marked word can be segmented on its own.  Models with other pieces encode texts whole.
    """

    MARK = "▁"

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.crossing = any(self.MARK in p.lstrip(self.MARK) for p in pieces)

    def whole(self, texts):
        return self.library.encode(texts, num_threads=1)

    def awkward(self, texts):
        if self.crossing:
            return pa.array(np.ones(len(texts), bool))
        return pc.match_substring_regex(texts, rf"^ |  | $|{self.MARK}|^$")

    def distinct(self, chunks):
        ids = self.library.encode(chunks.to_pylist(), num_threads=1)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum())), lengths

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts by the library's own decoder."""
        return self.library.decode([x.tolist() for x in ids], num_threads=1)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> ChunkTable:
    """The tokenizer of a .json or .model file; a worker process loads each file once."""
    return PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
