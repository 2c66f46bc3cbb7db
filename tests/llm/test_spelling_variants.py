"""Spelling variants against a brute-force search over made-up words."""

import collections
import random

from channelscope.llm.spelling_variants import spelling_variants, words_of_documents


def one_edit(a, b):
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(words):
    n = {w: k for w, k in collections.Counter(words).items() if w and len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n[w], len(near[w]), n.get(form.get(w), 0)) for w in n)


def test_variants_equal_brute_force_with_many_small_shards(spark):
    rng, words = random.Random(1), []
    for _ in range(60):
        base = "".join(rng.choice("aeinrstéüÀ") for _ in range(rng.randint(6, 9)))
        family = {base: 200}
        for _ in range(8):
            k, w = rng.randrange(len(base)), rng.choice(list(family))
            family[rng.choice([w[:k] + w[k + 1:], w[:k] + "x" + w[k:], w[:k] + rng.choice("aeé日I") + w[k + 1:]])] = rng.choice([4, 5, 7, 7, 36])
        words += [w for w, n in family.items() for _ in range(n)]
    words += ["aaaaaa"] * 30 + ["aaaaaaa"] * 6 + ["b" * 3000] * 25 + ["b" * 2999] * 5 + [None, "", "short"] * 9
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    want = expected(words)
    assert len({r[2] for r in want}) < len(want) and any(r[1] and r[1] != r[2] for r in want)
    for size in (16, 16384):
        got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(table, shard_words=size).collect())
        assert got == want
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éa B2c-ÉA", "x"), (2, None, "x"), (None, "", "x"), (3, "日本", "x")], "doc_id long, text string, word string")
    assert sorted(map(tuple, words_of_documents(docs).collect())) == [(1, "b"), (1, "c"), (1, "Éa"), (1, "Éa")]
