"""Language identification on held-out rows, odd rows and its numeric parts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lodgeframe.llm import languages


def test_held_out_rows_are_recognised(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learn = F.col("doc_id") % 3 != 0
    model = languages.fitted(documents, learn)
    found = languages.identified(documents.where(~learn), model).join(documents.select("doc_id", "lang"), "doc_id")
    right, n, score = found.where("lang IS NOT NULL AND lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg("score")).first()
    assert n > 250 and right >= 0.98 and abs(score - right) < 0.05
    assert (model.table == 0).mean() > 0.5


def test_odd_texts_and_clashing_columns(spark):
    # Made-up texts of two invented languages.
    rows = [(i, "lorem ipsum dolor " * 5 if i % 2 else "xyz zyx kyzx " * 5, "la" if i % 2 else "zz", 1) for i in range(60)]
    odd = [(100, None, "la", 1), (101, "", None, 1), (102, "12 34 !?", "la", 1), (103, "a", None, 1), (None, "ipsum dolor lorem", None, 1), (None, "ipsum dolor lorem", None, 1)]
    documents = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, letters int")
    found = languages.identified(documents, languages.fitted(documents, F.lit(True)))
    assert found.columns == ["doc_id", "lang_pred", "score"]
    got = found.collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    of = {r.doc_id: r.lang_pred for r in got}
    assert [of[i] for i in (100, 101, 102)] == ["und"] * 3 and of[103] in ("la", "zz") and of[None] == "la"
    assert all(of[i] == lang for i, _, lang, _ in rows)


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    model = languages.fitted(documents, F.lit(True))
    assert list(map(tuple, languages.identified(documents, model).collect())) == [(1, "und", 0.0)]
    assert languages.identified(documents.limit(0), model).collect() == []


def test_long_texts_are_read_in_parts_without_a_gap(monkeypatch):
    text = "The quick brown fox; jumps 12 times over the lazy dog. " * 20
    whole = [np.sort(np.concatenate(list(languages.ngrams(text))[n :: languages.LONGEST])) for n in range(languages.LONGEST)]
    monkeypatch.setattr(languages, "CHARACTERS_AT_ONCE", 37)
    parts = [np.sort(np.concatenate(list(languages.ngrams(text))[n :: languages.LONGEST])) for n in range(languages.LONGEST)]
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def test_temperature_undoes_a_known_factor():
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(20_000, 3))
    targets = np.array([rng.choice(3, p=p) for p in languages.softmax(scores)])
    assert abs(languages.temperature(scores * 4, targets) - 4) < 0.3
