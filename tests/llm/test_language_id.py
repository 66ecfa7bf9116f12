"""Held-out accuracy of the language model, and odd rows."""

import os

from pyspark.sql import functions as F

from hazardgeo.llm.language_id import UNKNOWN, fit, identify, language_report


def test_held_out_languages_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = language_report(spark, folder).where("held_out").join(docs, "doc_id").where("lang is not null")
    right = (F.col("lang") == F.col("lang_pred")).cast("int")
    share, accepted, score = judged.agg(F.avg(right), F.avg(F.when(F.col("accepted"), right)), F.avg("score")).first()
    assert share > 0.99
    assert accepted > 0.99
    assert abs(score - share) < 0.02


def test_odd_rows(spark):
    # Made-up texts in two languages of few words.
    texts = {"xa": "oru timana oru lesi", "xb": "Kzrt blkk, wrtz kzrt"}
    rows = [(i, texts[lang], lang, "x") for i in range(60) for lang in ("xa" if i % 3 else "xb",)]
    odd = [(60, None, "xa", "x"), (61, "", "xb", "x"), (62, "12 + 7!", None, "x"), (63, "KZRT " * 100_000, None, "x"), (None, "timana", "xb", "x"), (0, texts["xb"], "xb", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = identify(docs, fit(docs)).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got if r.doc_id is None or r.doc_id > 0}
    assert [by_id[i].lang_pred for i in (60, 61, 62)] == [UNKNOWN] * 3
    assert {by_id[i].score for i in (60, 61, 62)} == {0.0}
    assert (by_id[63].lang_pred, by_id[None].lang_pred, by_id[1].lang_pred) == ("xb", "xa", "xa")
    assert all(0 <= r.score <= 1 for r in got)
    unlearned = identify(docs, fit(docs.where("lang is null"))).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in unlearned} == {(UNKNOWN, 0.0, False)}
    assert identify(docs.limit(0), fit(docs)).collect() == []
