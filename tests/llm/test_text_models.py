"""Language and toxicity models by held-out accuracy, and surrogates, on made-up texts."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from channelscope.llm import toxicity
from channelscope.llm.language_id import fit_language_model, identify_languages
from channelscope.llm.surrogates import replace_personal_data
from channelscope.llm.toxicity import fit_toxicity_model, score_toxicity
from channelscope.llm.words import words_of

SOUNDS = {"aa": ("sch ung ver ein ich", "en er e"), "bb": ("qua lio ment eau ri", "que x s"), "cc": ("дом пра ско нов ста", "ый ая о")}


def sentence(rng, lang, n=40):
    stems, ends = (x.split() for x in SOUNDS[lang])
    return " ".join(rng.choice(stems) + rng.choice(stems) + rng.choice(ends) for _ in range(n))


def test_languages_and_spans(spark):
    rng = random.Random(1)
    train = [(lang, sentence(rng, lang)) for lang in SOUNDS for _ in range(30)] + [(None, "x"), ("aa", None)]
    model = fit_language_model(spark.createDataFrame(train, "lang string, text string"))
    assert model.languages == ["aa", "bb", "cc"]
    tests = [(k, lang, sentence(rng, lang)) for k, lang in enumerate(list(SOUNDS) * 10)]
    tests += [(100, "aa", sentence(rng, "aa", 60) + " " + sentence(rng, "bb", 20)), (101, "und", None), (102, "und", "12 — ”!"), (104, "und", "❤️ 12"), (103, "und", "")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(tests, "doc_id long, lang string, text string"), model).collect()}
    assert all(got[k].lang_pred == lang and 0 <= got[k].score <= 1 for k, lang, _ in tests)
    assert [s.lang for s in got[100].spans] == ["aa", "bb"] and abs(got[100].spans[0].words - 60) <= 2


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for k in range(900):
        words, toxic = sentence(rng, "bb").split(), k % 4 == 0
        for at in rng.sample(range(40), 4 * toxic):
            words[at] = rng.choice(["zworp", "gnarfel", "vuxxik"])  # invented insults
        rows.append((k, " ".join(words), int(toxic)))
    rows += [(1000, None, None), (1001, "", None), (None, "lone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs.drop("toxic"), docs.filter("doc_id % 5 != 0").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(got[k] >= 0.5) == bool(t) for k, _, t in rows[:900] if k % 5 == 0]
    assert len(got) == len(rows) and sum(right) / len(right) > 0.97 and got[1000] < 0.5 and got[1001] < 0.5


@pytest.fixture(scope="module")
def replaced(spark):
    # Invented people, numbers and credentials.
    texts = ["Mr Brown met Frau Anna Weiss; Mr. Brown wrote to x.y@mail.org, +1 (555) 010-0199.", "Card 4111 1111 1111 1111 from 10.20.30.40, not 1.2.",
             "x.y@mail.org and token ab12cd34ab12cd34ab12cd34ab12cd34!", "Госпожа Иванова", "Nothing here.", None, "", "Mr Brown"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(4, "Nothing here.", 4)], "doc_id long, text string, value int")
    return texts, replace_personal_data(docs, "key").collect()


def test_surrogates_are_consistent_and_keep_the_rest(replaced):
    texts, rows = replaced
    assert len(rows) == len(texts) + 1 and all(r.value == r.doc_id for r in rows)
    out = {r.doc_id: r.text for r in rows}
    assert all(out[k] == texts[k] for k in (4, 5, 6))
    assert not re.search("Brown|Weiss|Иванова|x\\.y@|4111|10\\.20\\.30|ab12cd34|010-0199", " ".join(t or "" for t in out.values()))
    name = re.match(r"Mr (\w+) met Frau (\w+a) (\w+); Mr\. (\w+) wrote to (\S+@\S+), \+1 \(\d{3}\) \d{3}-\d{4}\.$", out[0])
    assert name and name[1] == name[4] and out[7] == f"Mr {name[1]}" and out[2].startswith(name[5])
    assert re.fullmatch(r"Card \d{4} \d{4} \d{4} \d{4} from \d+\.\d+\.\d+\.\d+, not 1\.2\.", out[1])
    assert re.fullmatch("Госпожа [А-Я][а-я]+а", out[3])


# Invented people and numbers; each form must go, and what follows it must stay.
FORMS = ["Dr Jane Smith.", "+33 1 42 68 53 00.", "01 42 68 53 00.", "030 12345678.", "NL91ABNA0417164300.", "fe80::1ff:fe23:4567:890a.", "2001:0db8:85a3:0000:0000:8a2e:0370:7334."]


def test_common_forms_and_later_mentions(spark):
    texts = [f"See {form}" for form in FORMS] + ["Mr John Smith came. John Smith, Mr Smith and Smith are one; Smithson is not.", "Smith alone", "at 12:30:45 or 0.5 10 20"]
    out = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    for k, form in enumerate(FORMS):
        assert out[k] != texts[k] and out[k].startswith("See ") and out[k].endswith(".") and form.split()[-1] not in out[k]
    person = re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+) (\w+), Mr (\w+) and (\w+) are one; Smithson is not\.", out[len(FORMS)])
    assert person and person[1] == person[3] and person[2] == person[4] == person[5] == person[6] != "Smith"
    assert [out[k] for k in (len(FORMS) + 1, len(FORMS) + 2)] == texts[-2:]


def test_toxicity_ratios_equal_plain_python(spark):
    rng, rows = random.Random(7), []
    for k in range(300):
        words = [rng.choice("abcdefghij") * 3 for _ in range(12)] + ["zzz"] * (k % 3 == 0)
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    training = {r.doc_id: r.toxic for r in toxicity._training_rows(docs, docs.select("doc_id", "toxic"), 10_000).filter("not tune").collect()}
    hashes = {w: int(h) for w, h in zip(["", *(c * 3 for c in "abcdefghijz")], [0, *words_of(pa.array([c * 3 for c in "abcdefghijz"])).hashes])}
    groups, follows = {}, {(c, w): set() for c in (0, 1) for w in hashes}
    for k, text, toxic in rows:
        for before, word in zip(["", *text.split()], text.split()):
            groups.setdefault(word, set()).add(before)
            if k in training:
                follows[toxic, word].add(before)
    likely, free = {}, {}
    for c in (0, 1):
        counts = {w: len(follows[c, w]) for w in groups}
        less = toxicity.discounts({n: list(counts.values()).count(n) for n in range(1, 5)})
        total = sum(counts.values())
        free[c] = sum(less[min(n, 3)] for n in counts.values()) / total
        shared = {w: (len(g) + toxicity.PRIOR) / sum(len(g) + toxicity.PRIOR for g in groups.values()) for w, g in groups.items()}
        likely[c] = {w: (n - less[min(n, 3)]) / total + free[c] * shared[w] for w, n in counts.items()}
    want = {hashes[w]: math.log(likely[1][w] / likely[0][w]) - math.log(free[1] / free[0]) for w in groups}
    model = fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    assert dict(zip(model.words.tolist(), model.ratios)) == pytest.approx(want)
    assert hashes["zzz"] in model.words.tolist()


def test_every_word_of_a_text_counts_in_its_toxicity(spark):
    hashes = words_of(pa.array(["bad fine"])).hashes
    order = np.argsort(hashes)
    model = toxicity.ToxicityModel(hashes[order], np.array([2.0, -1.0])[order])
    texts = ["bad fine new", "bad bad", "fine", "new new new", "", None]
    got = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    known = {"bad": 2.0, "fine": -1.0}
    assert [r.ratio for r in got] == pytest.approx([math.log(1 + sum(math.exp(3 * known.get(w, 0.0)) for w in (t or "").split())) / 3 for t in texts])


def test_shared_counts_tell_every_context(spark):
    texts = [(" ".join(f"w{k} common" for k in range(at, at + 100)),) for at in (0, 50, 50)]
    got = [r.shared for r in toxicity._shared_counts(spark.createDataFrame(texts, "text string")).collect()]
    assert sorted(got) == [1] * 149 + [2, 150]
