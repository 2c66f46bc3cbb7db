"""Token operators against the tokenizer libraries themselves, and packing as an exact cover."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from channelscope.llm.packing import WindowPacker, cut, pack_documents
from channelscope.llm.pieces import encode_documents
from channelscope.llm.token_counts import count_tokens
from channelscope.llm.tokens import load_tokenizer

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Made-up texts with runs of white space, special strings, rare characters and signs.
TEXTS = ["", None, " ", "a b", "  a  b ", "a \n b\n\n c", "x\n y", "it's DON'T I'll", "<|endoftext|> hi <s>", "ÀÉ İstanbul Σας ὈΔΥΣΣΕΎΣ",
         "日本語 テキスト 12345", "a▁b ▁", "é x", "tab\tx \t y", "\x01 a\x02b\x00c", "a b   c", "😀 ok", "... !!! ''s 's", "a ", "word's 99 9a", "long " * 3000]


def path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", "x"), (3, "a b", "x")], "doc_id long, text string, ids string")


@pytest.mark.parametrize("name", FILES)
def test_chunk_tables_give_the_library_ids(name):
    tokenizer = load_tokenizer(path(name))
    want = [list(x) for x in tokenizer.whole([t or "" for t in TEXTS])]
    assert [x.tolist() for x in tokenizer.encode(pa.array(TEXTS))] == want
    assert tokenizer.count(pa.array(TEXTS)).tolist() == [len(x) for x in want]


def test_encoding_holds_little_more_than_the_ids():
    tokenizer = load_tokenizer(path(FILES[1]))
    texts = pa.array([" ".join(f"w{k % 70_000}" for k in range(at, at + 1000)) for at in range(0, 300_000, 1000)])
    tokenizer.encode(texts.slice(0, 1))
    tracemalloc.start()
    ids = tokenizer.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * sum(map(len, ids))
    assert [x.tolist() for x in ids[::50]] == tokenizer.whole(texts.to_pylist()[::50])


def test_every_vocabulary_entry_encodes_to_itself():
    tokenizer = load_tokenizer(path("word_bpe_49k.json"))
    ranks = tokenizer.fast._mergeable_ranks
    words = [t for t in ranks if t.endswith(b"\x01") and len(t) > 1]
    assert all(tokenizer.library.token_to_id(t[:-1].decode() + "</w>") == ranks[t] for t in words if t[:-1].isalpha())


def test_piece_round_trip(docs):
    model = load_tokenizer(path(FILES[2])).library
    rows = encode_documents(docs, path(FILES[2]), decode=True).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows[:len(TEXTS)]:
        ids = model.encode(TEXTS[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, model.decode(ids))


def test_counts_are_cached(docs, scratch):
    first = sorted(count_tokens(docs, path(FILES[0]), scratch).collect(), key=str)
    stored = docs.sparkSession.read.parquet(scratch).count()
    assert stored == len({t or "" for t in TEXTS})
    more = docs.union(docs.sparkSession.createDataFrame([(99, "entirely new", "")], docs.schema))
    again = sorted(count_tokens(more, path(FILES[0]), scratch).collect(), key=str)
    assert docs.sparkSession.read.parquet(scratch).count() == stored + 1
    assert [r for r in again if r.doc_id != 99] == first


def test_packing_covers_each_document_once(docs):
    pieces = pack_documents(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), path(FILES[1]), window=64).collect()
    tokenizer = load_tokenizer(path(FILES[1])).library
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [len(p.ids) // 4 for p in own[:-1]]).tolist()
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        ends = np.cumsum([len(p.ids) // 4 for p in own]).tolist()
        assert [p.offset for p in own] == [0] + ends[:-1]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1


def test_level_minimises_the_sum_of_squares():
    draw, packer = np.random.default_rng(1), WindowPacker(32)
    for n in draw.integers(1, 32, 400):
        def after(h):
            count = packer.count.copy()
            count[h] -= h > 0
            count[h + n] += h + n < 32
            return int((count ** 2).sum())
        options = [0] + [h for h in range(1, 33 - n) if packer.count[h]]
        assert after(packer.level(int(n))) == min(map(after, options))
        packer.place((0, 0, np.zeros(n, "<u4"), n), int(n))
    assert sum(len(p[2]) for w in cut(packer.rest(), 32) for p in w) == sum(len(p[2]) for p in packer.rest())


def test_empty_table(docs, scratch):
    none = docs.limit(0)
    assert not encode_documents(none, path(FILES[2])).count() + pack_documents(none, path(FILES[1])).count()
    assert not count_tokens(none, path(FILES[0]), scratch).count()
