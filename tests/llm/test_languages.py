"""Language models against a brute-force version, and identification on odd texts and held-out documents."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closepass.llm import language_id
from closepass.llm.texts import flat_texts

SCHEMA = "doc_id long, text string, lang string"
# Made-up texts of two made-up languages.
TEXTS = {
    "aa": ["Bana nabo, bana!", "nabo bana  na", "Élan ba 12 nabo"],
    "bb": ["tik tok kit", "kot tik-tik", "tok"],
}


def prepared(text):
    """Lower-case words with single blanks between them, three blanks before."""
    kept = "".join(c.lower() if c.isalpha() else " " for c in text)
    out = ""
    for c in kept:
        if c != " " or (out and out[-1] != " "):
            out += c
    return out


def brute_force(texts):
    """Interpolated Kneser-Ney with plain dictionaries; returns the chance of a character after three others."""
    counts = {4: Counter()}
    for text in texts:
        padded = "   " + prepared(text)
        counts[4].update(padded[i - 3 : i + 1] for i in range(3, len(padded)))
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])

    def chance(gram):
        if not gram:
            return None
        held, k = counts[len(gram)], len(gram)
        total = sum(n for g, n in held.items() if g[:-1] == gram[:-1])
        single, double = (sum(n == x for n in held.values()) for x in (1, 2))
        discount = (single + 0.5) / (single + 2 * double + 1)
        kinds = sum(g[:-1] == gram[:-1] for g in held)
        if k == 1:
            shorter = 1 / (kinds + 1) if gram in held else 2**-language_id.CHAR_BITS
        else:
            shorter = chance(gram[1:])
        if not total:
            return shorter
        return max(held[gram] - discount, 0) / total + discount * kinds / total * shorter

    return chance


@pytest.fixture(scope="module")
def counted(spark):
    """Models of the made-up texts, without calibration."""
    rows = [(i, t, lang) for lang, texts in TEXTS.items() for i, t in enumerate(texts)]
    rows = language_id.smoothed(language_id.count_sequences(spark.createDataFrame(rows, SCHEMA))).toPandas()
    arrays = []
    for lang in TEXTS:
        own = [rows[(rows.lang == lang) & (rows.length == k)].sort_values("place") for k in range(language_id.ORDER + 1)]
        arrays.append([(x.place.to_numpy(), x.chance.to_numpy(), x.back.to_numpy()) for x in own])
    return language_id.LanguageModels(list(TEXTS), arrays)


def test_costs_equal_brute_force(counted):
    asked = ["Bana kit nabo", "élan", "x y z", "tok tok", "bana\n\nna bo"]
    cost, size, _ = counted.costs(*flat_texts(pa.array(asked)))
    for i, text in enumerate(asked):
        padded = "   " + prepared(text)
        assert size[i] == len(padded) - 3
        for j, lang in enumerate(TEXTS):
            chance = brute_force(TEXTS[lang])
            want = -sum(math.log(chance(padded[k - 3 : k + 1])) for k in range(3, len(padded))) / size[i]
            assert math.isclose(cost[i, j], want, rel_tol=1e-6)


def test_texts_in_one_block_do_not_touch(counted):
    asked = ["tik", "", "bana", None, "kot tok"]
    together = counted.costs(*flat_texts(pa.array(asked)))[0]
    for i, text in enumerate(asked):
        assert np.allclose(together[i], counted.costs(*flat_texts(pa.array([text or ""])))[0][0])


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


def test_odd_texts(spark, documents):
    models = language_id.learn(documents)
    plain = documents.filter("lang = 'fr'").first().text
    # Made-up characters of a language that was not learnt, texts without letters, clashing column names.
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15 ☃"), (4, plain), (5, plain * 300), (6, "жъ щюя фыв " * 40), (4, plain)]
    asked = spark.createDataFrame([(*r, "kept", 0.5, "x") for r in rows], "doc_id long, text string, extra string, score double, found string")
    strict = language_id.identify(asked, models)
    assert strict.columns == ["doc_id", "text", "extra", "lang_pred", "score"]
    got = {r.doc_id: r.lang_pred for r in strict.collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "fr", 5: "fr", 6: "und"} and strict.count() == 7
    always = {r.doc_id: r for r in language_id.identify(asked, models, reject=False).collect()}
    assert always[6].lang_pred in models.names and always[3].lang_pred == "und" and always[3].score == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], SCHEMA)
    models = language_id.learn(docs)
    assert [r.lang_pred for r in language_id.identify(docs, models).collect()] == ["und", "und"]
    assert language_id.identify(docs.limit(0), models).count() == 0


def test_held_out_accuracy(spark, documents):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = language_id.document_languages(spark, tables).toPandas().merge(documents.select("doc_id", "lang").toPandas(), on="doc_id")
    tested = rows[rows.held_out]
    assert len(tested) > 250 and (tested.lang_pred == tested.lang).mean() > 0.98 and rows.score.between(0, 1).all()
