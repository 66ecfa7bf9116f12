"""The recogniser trained on readers' labels: quality on articles it didn't learn from."""

import pytest
from pyspark.sql import functions as F

from hazardgeo.operators.place_tagger import annotated_articles, compare_place_finders, find_places, train_taggers
from hazardgeo.plans.jobs import run_compare_place_finders
from hazardgeo.schemas import CORPUS, ENTITY_ANNOTATIONS, GAZETTEER
from hazardgeo.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_are_found_in_unseen_articles(spark, data_root, work_dir, folder):
    path = f"{data_root}/{folder}"
    rows = run_compare_place_finders(spark, path, f"{work_dir}/scores").collect()
    scores = {r.finder: r for r in spark.read.parquet(f"{work_dir}/scores").collect()}
    pairs = {name: {(r.article_id, x) for r in rows for x in r[name]} for name in ("labelled", "matched", "recognised")}
    for finder, score in scores.items():
        right = len(pairs[finder] & pairs["labelled"])
        assert score.precision == pytest.approx(right / len(pairs[finder]))
        assert score.recall == pytest.approx(right / len(pairs["labelled"]))
        assert score.f1 == pytest.approx(2 * right / (len(pairs[finder]) + len(pairs["labelled"])))
    assert scores["recognised"].f1 > 0.93
    listed = {r.name for r in read_table(spark, path, "gazetteer").collect()}
    unlisted = {pair for pair in pairs["labelled"] if pair[1] not in listed}
    assert len(unlisted & pairs["recognised"]) > 0.8 * len(unlisted) > 0
    ids = [r.article_id for r in read_table(spark, path, "entity_annotations").join(read_table(spark, path, "articles"), "article_id", "left_semi").select("article_id").distinct().collect()]
    assert sorted(r.article_id for r in rows) == sorted(ids)


def test_marks_of_both_readers_and_marks_that_do_not_fit(spark):
    articles = spark.createDataFrame([(1, None, None, "Rain in Oslo", None, None, None, None, None, None, None)] * 2, CORPUS)
    marks = [(1, 1, "a", [("title", 8, 12, "Oslo", "GPE")]), (2, 1, "b", [("title", 0, 4, "Oslo", "GPE"), (None, None, None, None, None)]), (3, 9, "b", [])]
    rows = annotated_articles(articles, spark.createDataFrame(marks, ENTITY_ANNOTATIONS))
    assert [(r.article_id, len(r.spans)) for r in rows.collect()] == [(1, 3)]
    tagger = train_taggers(rows.withColumn("fold", F.lit(1)))[0]
    assert find_places("Rain in Oslo", tagger) == ["Oslo"]
    assert find_places(None, tagger) == []
    got = compare_place_finders(articles, spark.createDataFrame(marks, ENTITY_ANNOTATIONS), spark.createDataFrame([], GAZETTEER)).collect()
    assert [(r.article_id, r.labelled, r.matched) for r in got] == [(1, ["Oslo"], [])]

