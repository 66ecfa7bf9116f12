"""JSON-array inputs and JSON Lines exports on built files. Texts are made up
for the tests."""

import json
import os

from hazardgeo.schemas import RAW_ARTICLE
from hazardgeo.sources.json_files import load_json_arrays, read_json_arrays, read_json_lines, write_json_lines


def test_read_arrays_keeps_order_and_reports_malformed(spark, work_dir):
    folder = os.path.join(work_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"title": "first", "source": {"id": None, "name": "W"}}, {"title": "second", "source": None}], f)
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"title": "not an array"')
    for name, text in [("c", '{"title": "one object"}'), ("d", '[{"title": "then junk"}] more'), ("e", '[{"title": "cut"}, {"ti')]:
        with open(os.path.join(folder, f"{name}.json"), "w") as f:
            f.write(text)
    rows, malformed = read_json_arrays(spark, folder, RAW_ARTICLE)
    got = sorted((r["position"], r["title"], r["source"] is None) for r in rows.collect())
    assert got == [(0, "first", False), (1, "second", True)]
    assert [r["reason"] for r in malformed.collect()] == ["not_a_json_array"] * 4
    assert load_json_arrays(spark, folder, RAW_ARTICLE, f"{work_dir}/report").count() == rows.count()
    assert {tuple(r) for r in spark.read.parquet(f"{work_dir}/report").collect()} == {(r["file"], "not_a_json_array") for r in malformed.collect()}


def test_a_repeated_key_does_not_reject_the_file(spark, work_dir):
    with open(os.path.join(work_dir, "a.json"), "w") as f:
        f.write('\n[{"title": "one", "url": "u", "url": "u"}, {"title": "two"}]\n')
    rows, malformed = read_json_arrays(spark, work_dir, RAW_ARTICLE)
    assert [r["title"] for r in rows.orderBy("position").collect()] == ["one", "two"]
    assert malformed.count() == 0


def test_json_lines_round_trip_keeps_nulls(spark, work_dir):
    df = spark.createDataFrame([(None, "t", None, None, None, None, None, None)], RAW_ARTICLE)
    target = os.path.join(work_dir, "out")
    write_json_lines(df, target)
    text = "".join(open(os.path.join(target, p)).read() for p in os.listdir(target) if p.endswith(".json"))
    assert '"title":null' in text and '"source":null' in text
    assert read_json_lines(spark, target, RAW_ARTICLE).collect() == df.collect()


def test_raw_news_file_reports_counts_and_skips(spark, work_dir):
    from hazardgeo.plans.ingest import process_raw_news_file
    from hazardgeo.schemas import GAZETTEER

    folder = os.path.join(work_dir, "raw-news")
    os.makedirs(folder)
    elements = [
        {"title": "Flood in Lyon", "source": {"id": None, "name": "W"}, "disaster_type": "flood", "url": "u1"},
        {"title": "Flood in Lyon", "source": None, "disaster_type": "flood", "url": "u2"},
        {"title": "Quiet day", "source": {"id": None, "name": "W"}, "disaster_type": "flood", "url": "u3"},
        {"title": "Flood in Lyon", "source": {"id": None, "name": "W"}, "disaster_type": "flood", "url": "u1"},
    ]
    with open(os.path.join(folder, "dump.json"), "w") as f:
        json.dump(elements, f)
    with open(os.path.join(folder, "broken.json"), "w") as f:
        f.write("[{")
    gaz = spark.createDataFrame([("Lyon", "GPE", 45.7, 4.8, "Lyon", 1)], GAZETTEER)
    result = process_raw_news_file(spark, folder, gaz, os.path.join(work_dir, "processed"))
    kept = sorted((r["position"], r["url"], r["source"]) for r in result.processed.collect())
    assert kept == [(0, "u1", "W"), (3, "u1", "W")]
    assert [tuple(r) for r in result.counts.collect()] == [(4, 2)]
    skipped = {(r["position"], r["reason"]) for r in result.skipped.collect()}
    assert skipped == {(1, "null_source"), (2, "no_location"), (None, "not_a_json_array")}
