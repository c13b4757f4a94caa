"""The two trained networks: gradients against differences, held-out accuracy, odd rows. Texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pointmend.llm import gru, language_id, toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose

LANGUAGES = {"aa": "ka lo mi ten sur pel", "bb": "dra vök un esh ghi öt", "cc": "que ción ara los té ñi"}
BAD = ["blarg", "snirk", "vulp"]


def test_recurrent_gradients_equal_differences():
    rng = np.random.default_rng(0)
    recurrent, x = 0.5 * rng.standard_normal((9, 3)), 0.5 * rng.standard_normal((5, 9, 4))
    weigh = rng.standard_normal((5, 3, 4))

    def total(w, backwards, keep=None):
        states = gru.run(w.astype(np.float32), lambda t, out: np.copyto(out, x[t]), 5, 4, backwards, keep)
        return float((states * weigh).sum())

    for backwards in (False, True):
        keep = []
        total(recurrent, backwards, keep)
        found, _ = gru.gradients(recurrent.astype(np.float32), keep, weigh.astype(np.float32))
        for i in np.ndindex(3, 3):
            up, down = recurrent.copy(), recurrent.copy()
            up[i] += 1e-2
            down[i] -= 1e-2
            assert found[i] == pytest.approx((total(up, backwards) - total(down, backwards)) / 2e-2, abs=2e-2)


@pytest.fixture(scope="module")
def language_rows():
    return [(prose(i, 5 + i % 60, s), name) for i in range(120) for name, s in LANGUAGES.items()]


def test_languages_of_held_out_texts(spark, language_rows):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(language_rows)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(table.filter("doc_id < 240"))
    found = language_id.identify(table.filter("doc_id >= 240"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in found)
    odd = documents(spark, [*ODD_TEXTS, "123 456"]).withColumnRenamed("source", "lang_pred")
    by_text = {r.text: r for r in language_id.identify(odd, model).collect()}
    assert len(by_text) == len(ODD_TEXTS) + 1
    assert all(by_text[t].lang_pred == "und" and by_text[t].lang_score == 0 for t in (None, "", "123 456"))
    assert by_text["Word"].lang_pred in LANGUAGES
    mixed = prose(1, 60, LANGUAGES["aa"]) + " " + prose(2, 60, LANGUAGES["cc"])
    labels = model.label_positions(mixed)
    assert len(labels) == len(mixed.encode()) and labels.count("aa") > 100 and labels.count("cc") > 100


def test_untrained_language_model_labels_nothing(spark):
    model = language_id.learn(documents(spark, ["abc"], lang=None))
    assert {r.lang_pred for r in language_id.identify(documents(spark, ["abc", None]), model).collect()} == {"und"}
    assert language_id.identify(documents(spark, []), model).count() == 0


def test_toxic_words_count_anywhere_in_a_text(spark):
    rows = []
    for i in range(900):
        text = prose(i, 10 + i % 90).split()
        if i % 3 == 0:
            text.insert(i % len(text), BAD[i % 7 % 3])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.filter("doc_id < 600"))
    found = toxicity.score(table.filter("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in found]) > 0.95
    long = prose(5000, 3000)
    scores = {r.doc_id: r.toxicity for r in toxicity.score(documents(spark, [long, long + " Snirk! " + long, *ODD_TEXTS]), model).collect()}
    assert scores[0] < 0.5 <= scores[1]
    assert scores[2] == scores[3] == scores[4] == 0 and len(scores) == len(ODD_TEXTS) + 2


def test_untrained_toxicity_model(spark):
    model = toxicity.learn(documents(spark, []).selectExpr("*", "0 toxic"))
    assert toxicity.score(documents(spark, ["abc", None]), model).count() == 2
