"""Near-duplicate texts and vectors, repeated passages and top-k search against brute force on made-up rows."""

import random

import numpy as np
import pyarrow as pa

from channelscope.llm.bag_minhash import near_duplicate_groups, overlap, signatures, weighted_sets
from channelscope.llm.batches import text_slices
from channelscope.llm.components import connected_components
from channelscope.llm.hash_filter import likely_matches
from channelscope.llm.sentence_spans import drop_repeated_spans
from channelscope.llm.small_world import near_duplicate_vectors
from channelscope.llm.threshold_search import SortedLists, top_inner_products


def prose(rng, n):
    return " ".join("".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) + ("." if k % 9 == 8 else "") for k in range(n))


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2 ** 62, 400).astype(np.uint64)
    b = np.concatenate([a[60:], rng.integers(0, 2 ** 62, 60).astype(np.uint64), np.repeat(a[100:120], 3)])
    a = np.concatenate([a, np.repeat(a[100:120], 6)])
    both = signatures(*weighted_sets(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])), 2, 4096)
    assert abs((both[0] == both[1]).mean() - overlap(a, b)) < 0.04


def test_near_duplicate_texts(spark):
    rng = random.Random(3)
    base = prose(rng, 300)
    words = base.split()
    near = []
    for k in range(30):  # a group of near copies, one word changed in each
        near.append(" ".join(words[:k * 7] + ["other"] + words[k * 7 + 1:]))
    rows = [(0, base), (1, base.upper())] + [(2 + k, t) for k, t in enumerate(near)]
    rows += [(100 + k, prose(rng, 200)) for k in range(40)] + [(200, None), (201, ""), (202, "one two"), (203, "One, two!"), (None, base), (204, "?!"), (204, "?!")]
    got = {r.key: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len({r[0] for r in rows})
    group = {r.group_id for k, r in got.items() if 0 <= k < 32}
    assert len(group) == 1 and sum(r.kept for k, r in got.items() if r.group_id in group) == 1
    assert all(got[k].kept and got[k].n_links == 0 for k in [*range(100, 140), 200, 201, 204])
    assert got[203].group_id == 202 and not got[203].kept


def test_only_texts_with_a_wanted_key_go_into_a_join(spark):
    rows = spark.range(20_000).selectExpr("if(id = 5, null, id) as key", "repeat('x', int(id % 7)) as text")
    got = {r.key for r in likely_matches(rows, spark.range(0, 20_000, 50).withColumnRenamed("id", "key")).collect()}
    assert got >= set(range(0, 20_000, 50)) and len(got) < 2000 and None not in got
    assert likely_matches(rows, spark.range(0).withColumnRenamed("id", "key")).count() == 0


def test_slices_stay_small_whatever_the_batch():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 2000] * 500 + ["word " * 600_000, None]})
    parts = list(text_slices([batch]))
    assert sum(p.num_rows for p in parts) == 502 and pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 1 << 20 for p in parts)


def test_near_copies_within_a_large_template_family(spark):
    rng = random.Random(8)
    template, rows = prose(rng, 261).split(), []
    for k in range(600):  # all alike at about 0.77; 60 pairs also share half of their own words
        own = prose(rng, 39).split()
        if k % 2 and k < 120:
            own[:20] = rows[-1][1].split()[261:281]
        rows.append((k, " ".join(template + own)))
    got = {r.key: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].group_id for k in range(600)] == [k - k % 2 if k < 120 else k for k in range(600)]


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage, own = prose(rng, 63), [prose(rng, 45) + "." for _ in range(5)]
    rows = [(k, f"{t}\n{passage}\n{t[::-1]}" if k else f"{t} {passage}", k) for k, t in enumerate(own)] + [(7, None, 1), (8, "", 1), (9, "Yes. No. Yes. No.", 1)]
    out = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()}
    assert len(out) == len(rows) and out[0].text == rows[0][1] and out[7].text is None
    assert out[9].text == rows[9 - 2][1] and all(out[k].key == k for k in range(5))
    for k in range(1, 5):
        assert out[k].removed_sentences == 7 and passage.split(".")[2] not in out[k].text
        assert own[k].rstrip(".") in out[k].text and own[k][::-1] in out[k].text


def test_repeated_passages_without_whole_sentences(spark):
    rng = random.Random(10)
    words = [prose(rng, 200).replace(".", "").split() for _ in range(12)]
    passages = [w[:50] for w in words[:4]]
    rows = [(k, " ".join(words[4 + k % 4][k // 4 * 60:][:40] + passages[k % 4] + words[8 + k % 4][k // 4 * 60:][:40])) for k in range(12)]
    out = {r.doc_id: r.text.split() for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        text = text.split()
        assert out[k][:40] == text[:40] and out[k][-40:] == text[-40:]
        assert len(out[k]) == 130 if k < 4 else len(out[k]) <= 80 + 2 * 7


def test_top_inner_products(spark):
    rng = np.random.default_rng(5)
    v = rng.integers(-20, 20, (300, 8))
    v[50:60], v[7] = v[40], 0
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, vector array<long>")
    got = top_inner_products(table.filter("id % 7 = 0"), table, k=5, query_rows=16, vector_rows=64).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 7):
        others = sorted((int(-(v[i] @ v[q])), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(others)]
    assert [tuple(r) for r in got] == want
    assert top_inner_products(table.limit(0), table).count() == 0


def test_many_queries_read_the_sorted_lists_together():
    rng = np.random.default_rng(8)
    v = rng.integers(-9, 10, (9000, 6)) * np.where(np.arange(9000) % 50, 1, 9)[:, None]  # few long vectors, so reading stops early
    v[:3], v[100:160] = 0, v[50]
    for kind in (np.float32, np.int64):
        query, found, score = SortedLists(np.arange(9000), v.astype(kind)).top(np.arange(120), v[:120].astype(kind), 7)
        for q in range(120):
            scores = v @ v[q]
            want = [i for i in np.lexsort((np.arange(9000), -scores)) if i != q][:7]
            assert found[query == q].tolist() == want and score[query == q].tolist() == scores[want].tolist()


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(600, 16))
    v[100:180] = v[100] + 0.05 * rng.normal(size=(80, 16))
    v[300:310] = v[200:210] * 3 + 0.1 * rng.normal(size=(10, 16))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95) & ~np.eye(600, dtype=bool)
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, shard_rows=150, query_rows=400).collect()}
    assert len(got) == 605 and all(got[i].kept and got[i].n_links == 0 for i, _ in odd)
    found = np.array([got[i].n_links for i in range(600)])
    assert (found <= true.sum(1)).all() and found.sum() >= 0.98 * true.sum()
    assert {got[i].component_id for i in range(100, 180)} == {100}


def test_thousands_of_equal_and_nearly_equal_vectors(spark):
    rng = np.random.default_rng(9)
    v = rng.normal(size=(7000, 16))
    v[:3000], v[3000:6000] = v[0], v[3000] * rng.uniform(1, 9, (3000, 1))  # copies, and the same direction at other lengths
    v[6000:6010] = v[0] + 0.01 * rng.normal(size=(10, 16))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert all(got[i].n_links == 3009 and got[i].component_id == 0 for i in [*range(3000), *range(6000, 6010)])
    assert sum(got[i].n_links for i in range(3000, 6000)) >= 0.98 * 3000 * 2999
    assert {got[i].component_id for i in range(3000, 6000)} == {3000}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 400)] + [(500, 500)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 400)}
