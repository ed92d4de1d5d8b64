"""Rare languages, letters of all scripts, and scores against plain sums of trigram vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from waterline.llm import language


def test_a_rare_language_is_learned(spark):
    ids = spark.range(400).select(F.col("id").alias("doc_id"))
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(3).collect()]
    rare = F.col("doc_id").isin(last)
    docs = ids.select("doc_id", F.when(rare, "zyx wuv zyx qop").otherwise("the cat and the dog sat in the den").alias("text"),
                      F.when(rare, "rr").otherwise("cc").alias("lang"))
    found = language.predict_languages(docs, language.learn_profiles(docs, most=40)).join(docs, "doc_id")
    assert found.where("lang != lang_pred").count() == 0


def test_scores_equal_sums_over_all_trigrams(spark, monkeypatch):
    monkeypatch.setattr(language, "TRIGRAMS_AT_ONCE", 7)
    gothic = "".join(chr(0x10330 + i % 20) for i in range(60))
    texts = {"en": "the cat and the dog sat in the den", "de": "der hund und die katze sind im haus", "got": gothic}
    rows = [(i, text, lang, 0, "x") for i, (lang, text) in enumerate(texts.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, _lang string")
    profiles = language.learn_profiles(docs)

    def vector(text):
        codes = [0, 0, *(int(language._LETTERS[ord(c)]) for c in text), 0, 0]
        found = np.array([a << 12 | b << 6 | c for a, b, c in zip(codes, codes[1:], codes[2:]) if a or b or c])
        total = language.trigram_vectors(found).astype(np.float64).sum(0)
        return total / np.linalg.norm(total)

    asked = ["the dog", "ein hund", gothic[5:30], "zzz", "12 ...", "", None]
    got = {r.doc_id: r for r in language.predict_languages(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), profiles).collect()}
    for i, text in enumerate(asked[:4]):
        near = {lang: vector(text) @ vector(own) for lang, own in texts.items()}
        assert got[i].lang_pred == max(near, key=near.get) and got[i].score == pytest.approx(max(0, *near.values()), abs=1e-5)
    assert [got[i].lang_pred for i in (0, 1, 2, 4, 5, 6)] == ["en", "de", "got", "und", "und", "und"]
    assert language.learn_profiles(docs.limit(0)).languages == []
    assert language.predict_languages(docs.limit(0), profiles).collect() == []
