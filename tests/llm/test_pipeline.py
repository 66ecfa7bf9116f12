"""The whole pipeline over a small corpus."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    left = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < left.count() < docs.count()


def test_stages_on_odd_rows_and_clashing_columns(spark, work_dir):
    """Made-up rows: nulls, empty and very long texts, repeated rows, and columns named like the stages' own."""
    names = ["score", "toxicity", "leaked_items", "row_key", "shared_windows", "secret_spans", "secret_blob", "node", "root", "row"]
    question = "how many of the eleven grey herons that stood by the lower lock flew off before the first barge came through"
    texts = [None, "", " \n", "one two", "one two", "w " * 200_000, f"They ask {question} today", "plain words of a calm day by the sea with nothing in them", None]
    rows = [(i % 8, text, *(str(i) for _ in names)) for i, text in enumerate(texts)] + [(None, "no id here", *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (7, 0), (None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, work_dir)
        if name != "pieces":
            assert found.columns == docs.columns
        kept[name] = found.collect()
        assert stage(spark, docs.limit(0), work_dir).collect() == []
    assert sorted(kept["toxicity"], key=str) == sorted(docs.collect(), key=str)
    assert sorted(r.text or "" for r in kept["near duplicates"]) == sorted(x or "" for x in [*texts[:4], *texts[5:8], "no id here"])  # the last null repeats the first
    assert len(kept["benchmark leaks"]) == len(rows) - 1
    assert sorted(kept["secrets"], key=str) == sorted(docs.collect(), key=str)
    assert len(kept["pieces"]) == len(rows)
