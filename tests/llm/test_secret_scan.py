"""Secret scans on made-up credentials, none of which is in use anywhere."""

import base64
import os
import random
import re
import string

from channelscope.llm.secret_scan import find_secrets

VOCABULARY = "byte_bpe_50k.tiktoken"


def found(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r.spans for r in find_secrets(docs, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}").collect()}
    return [[(s.kind, texts[k][s.start:s.end]) for s in rows[k]] for k in range(len(texts))]


def test_known_forms(spark):
    key = "AKIA" + "B7" * 7
    got = found(spark, [f"é 日 Password: 'hunter-hunter2' and {key}, {key[:17]}", "token: short secret=password=abcdefghijkl", "paſſword=abcdefghijklmno", None, "",
                        "api_KEY = 0123456789abcdef", "x" * 300000 + " token=" + "f" * 20])
    assert got[0] == [("assign", "Password: 'hunter-hunter2"), ("access", key)]
    assert got[1] == [("assign", "secret=password=abcdefghijkl")]
    assert got[2:5] == [[], [], []]
    assert got[5] == [("assign", "api_KEY = 0123456789abcdef"), ("hex", "0123456789abcdef")]
    assert got[6] == [("assign", "token=" + "f" * 20), ("hex", "f" * 20)]


def test_a_match_that_is_too_short_still_uses_up_its_text(spark):
    assert found(spark, ["password=token: abcdefghijklmnop"]) == [[]]


def test_random_strings_but_not_names_or_public_digests(spark):
    rng = random.Random(1)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    keys += [base64.b64encode(rng.randbytes(30)).decode() for _ in range(200)]
    hits = found(spark, [f"use {k} now" for k in keys])
    assert sum(h == [("random", k)] for h, k in zip(hits, keys)) >= 0.99 * len(keys)
    harmless = ["getUserAccountSettingsFromDatabase", "Donaudampfschifffahrtsgesellschaft", "/usr/local/lib/python3/site-packages", "vakuutusyhtiöidentoimihenkilöt",
                "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709", "123E4567-E89B-12D3-A456-426614174000", "2024-01-12-0000-0000-1234", "sha256-" + base64.b64encode(rng.randbytes(32)).decode()]
    assert not any(re.search("random", str(h)) for h in found(spark, harmless))
