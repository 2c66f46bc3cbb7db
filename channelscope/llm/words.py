"""Words of many texts at once: 64-bit hashes, byte positions and text offsets as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SPACE_BYTES = np.array([chr(b).isspace() and b < 128 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each new value begins in a sorted array."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values of an array in ascending order.  Sorts the array itself, so that little else is held."""
    values.sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, .. n - 1 modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per span of values; a span runs to the next start, and zeros at its end do not count.

    Each span is a polynomial in BASE.  It is summed at its global position and then shifted
    back, so equal spans hash alike wherever they stand.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = powers(BASE, len(values))
    terms *= values
    summed = np.add.reduceat(terms, starts)
    del terms
    return mix(summed * powers(BASE_INVERSE, len(values))[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets that divide them; null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """hashes and starts per word; words of text i are offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(data: np.ndarray, text_offsets: np.ndarray, member: np.ndarray = WORD_BYTES) -> Words:
    """Words are maximal runs of member bytes within one text."""
    inside = member[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = text_offsets[:-1][np.diff(text_offsets) > 0]
    start[first] = inside[first]
    starts = np.flatnonzero(start)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= inside
    return Words(span_hashes(values, starts), starts, np.searchsorted(starts, text_offsets))


def words_of(texts: pa.Array) -> Words:
    """Lower-case words of letters and digits; ASCII punctuation and white space separate them."""
    return split_words(*text_bytes(pc.utf8_lower(pc.fill_null(texts, ""))))


def shingle_hashes(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of size words, and the n + 1 offsets per text.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(words.offsets)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], per_text)
    left = np.repeat(words.offsets[1:], per_text) - at
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * BASE + np.where(left > k, padded[at + k], np.uint64(0))
    return mix(out), offsets


# ASCII letters and all bytes of longer characters.
LETTER_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts as bytes, with one space for all else and at both ends, and text offsets.

    Marks belong to letters; a text that holds marks but no letter is empty.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    texts = pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), texts, pa.scalar("", pa.large_string()))
    signs = pc.match_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}]")
    if pc.any(signs).as_py():
        cleaned = pc.replace_substring_regex(texts.filter(signs), r"[^\x00-\x7f\p{L}\p{M}]+", " ")
        texts = pc.replace_with_mask(texts, signs, cleaned)
    space, joint = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(space, texts, space, joint))
    data = np.where(LETTER_BYTES[data], data, np.uint8(32))
    letters = data != 32
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    keep[offsets[:-1]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
