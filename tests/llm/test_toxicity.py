"""Held-out accuracy of the toxicity model, and odd rows."""

import os

from pyspark.sql import functions as F

from hazardgeo.llm.toxicity import fit, score, toxicity_report


def test_held_out_labels_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id")
    right = judged.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    shares = dict(map(tuple, right))
    assert shares[0] > 0.98
    assert shares[1] > 0.7


def test_odd_rows_are_scored(spark):
    # Made-up texts: one rude word marks the toxic ones.
    rows = [(i, "you utter clod" if i % 3 == 0 else "a calm day", "x") for i in range(90)]
    rows += [(90, None, "x"), (91, "", "x"), (None, "CLOD!", "x"), (0, "a calm day", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(5, None), (None, 1), (90, 0)], "doc_id long, toxic int")
    model = fit(docs, labels)
    scored = score(docs, model, ["doc_id", "text"]).collect()
    assert len(scored) == len(rows)
    by_text = {r.text: r.score for r in scored}
    assert by_text["you utter clod"] > 0.5 > by_text["a calm day"]
    assert by_text[None] == by_text[""]
    assert by_text["CLOD!"] > by_text[""]
    assert score(docs.limit(0), model, ["doc_id"]).collect() == []
    assert {r.score for r in score(docs, fit(docs, labels.limit(0)), ["doc_id"]).collect()} == {0.5}
