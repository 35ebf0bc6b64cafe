"""Language profiles and the quality model: accuracy on rows held out from learning. All texts are made up for the test."""

import random

import numpy as np

from loadshape.llm import language, quality_model

SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schle", "burg", "wein", "ung"], "zz": ["до", "ма", "ли", "ре"]}


def words(rng, kind, n):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randrange(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, lang, rng.randrange(3, 40)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    profiles = language.learn_profiles(docs.where("doc_id % 3 != doc_id % 5"))
    assert sorted(profiles) == sorted(SYLLABLES)
    right = [r.lang_pred == rows[r.doc_id][2] for r in language.predict(docs, profiles).collect()]
    assert np.mean(right) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "Kato!")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(odd, profiles).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4][0] == "xx"
    assert {r.lang_pred for r in language.predict(odd, {}).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        good = i % 3 != 0
        text = words(rng, "xx", rng.randrange(20, 60))
        rows.append((i, text if good else text.replace(" ", "## | "), int(good), None if i % 7 == 0 else len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, n_chars long").repartition(4)
    model = quality_model.learn(docs.where("doc_id < 250"), ("n_chars",))
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model, ("n_chars",)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 != 0) for i in range(250, 400)]) > 0.97
    odd = spark.createDataFrame([(1, None, None), (2, "", 0)], "doc_id long, text string, n_chars long")
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model, ("n_chars",)).collect())


def test_pairwise_terms_equal_the_double_sum():
    rng = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=quality_model.BUCKETS), rng.normal(size=(quality_model.BUCKETS, 4)))
    bucket, value = np.array([3, 9, 27, 5]), np.array([0.5, 1.0, -2.0, 0.1])
    got = model.logits(quality_model.Features(bucket, value, np.array([0, 4])))[0][0]
    pairs = sum(model.factors[bucket[i]] @ model.factors[bucket[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.isclose(got, 0.3 + model.weights[bucket] @ value + pairs)
