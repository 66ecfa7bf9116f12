"""Batch ingest behaviour on a built corpus: URL rules, replays, quarantine
and keyword precedence. Articles, hosts and places are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hazardgeo.plans import ingest as G
from hazardgeo.schemas import CORPUS, EVENTS, GAZETTEER, HAZARD_TERMS
from hazardgeo.sources.events import EventStore

AS_OF = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
LANDED = dt.datetime(2024, 3, 7, 12, 0)
SRC = ("w", "Wire")


def corpus(spark, rows):
    full = [
        (aid, src, None, title, desc, url, None, pub, None, "en", LANDED)
        for aid, src, title, desc, url, pub in rows
    ]
    return spark.createDataFrame(full, CORPUS)


def setup(spark, work_dir, stored_urls=()):
    terms = spark.createDataFrame([(0, "earthquake"), (1, "flood")], HAZARD_TERMS)
    gaz = spark.createDataFrame(
        [("Lyon", "GPE", 45.7, 4.8, "Lyon", 1), ("Nice", "GPE", 43.7, 7.2, "Nice", 1)], GAZETTEER
    )
    base = f"{work_dir}/base"
    stored = [
        (f"s{i}", "t", None, None, u, None, "2024-01-01", "Wire", "flood",
         [("Lyon", 1.0, 1.0, "Lyon")], "2024-01-01T00:00:00.000000")
        for i, u in enumerate(stored_urls)
    ]
    spark.createDataFrame(stored, EVENTS).write.parquet(base)
    return terms, gaz, EventStore(spark, f"{work_dir}/store", base=base)


ROWS = [
    (1, SRC, "Flood in Lyon", None, "https://a.example/1", "2024-03-07T10:00:00Z"),
    (1, SRC, "Flood in Lyon", None, "https://a.example/1", "2024-03-07T10:00:00Z"),
    (2, SRC, "Flood news", "no place", "https://a.example/2", "2024-03-07T11:00:00Z"),
    (3, SRC, "Flood hits Nice", None, "https://a.example/2", "2024-03-06T11:00:00Z"),
    (4, SRC, "Earthquake and flood in Nice", None, "https://a.example/4", "2024-03-07T09:00:00Z"),
    (5, None, "Flood in Lyon", None, "https://a.example/5", "2024-03-07T09:00:00Z"),
    (6, SRC, "Flood in Lyon", None, None, "2024-03-07T08:00:00Z"),
    (7, SRC, "Flood in Nice", None, None, "2024-03-07T07:00:00Z"),
    (8, SRC, "Flood in Nice", None, "https://a.example/stored", "2024-03-07T07:00:00Z"),
    (9, SRC, "Flood in Nice", None, "https://a.example/9", "2024-02-20T07:00:00Z"),
]


def test_batch_rules(spark, work_dir):
    terms, gaz, store = setup(spark, work_dir, ["https://a.example/stored"])
    result = G.ingest_corpus_batch(corpus(spark, ROWS), terms, gaz, store, AS_OF, 2, 100,
                                   quarantine_path=f"{work_dir}/quarantine", metrics_path=f"{work_dir}/metrics")
    got = {(r["url"], r["article_id"], r["disaster_type"]) for r in result.events.collect()}
    assert got == {
        ("https://a.example/1", 1, "flood"),
        ("https://a.example/2", 3, "flood"),
        ("https://a.example/4", 4, "earthquake"),
        (None, 6, "flood"),
    }
    assert result.added == 4
    quarantined = spark.read.parquet(f"{work_dir}/quarantine").collect()
    assert [(r["item"], r["reason"]) for r in quarantined] == [("5", "null_source")]
    metrics = {r["disaster_type"]: (r["found"], r["located"], r["added"]) for r in result.metrics.collect()}
    assert metrics["earthquake"] == (1, 1, 1)
    assert metrics[None] == tuple(a + b for a, b in zip(metrics["earthquake"], metrics["flood"]))
    kept = spark.read.parquet(f"{work_dir}/metrics").where("disaster_type is null").collect()
    assert [(r["batch_id"], r["found"], r["located"], r["added"]) for r in kept] == [(result.batch_id, *metrics[None])]


def test_replay_adds_nothing(spark, work_dir):
    terms, gaz, store = setup(spark, work_dir)
    articles = corpus(spark, ROWS)
    first = G.ingest_corpus_batch(articles, terms, gaz, store, AS_OF, 2, 100)
    second = G.ingest_corpus_batch(articles, terms, gaz, store, AS_OF, 2, 100)
    assert first.added > 0 and second.added == 0
    again = G.ingest_corpus_batch(articles, terms, gaz, store, AS_OF, 2, 100, batch_id=first.batch_id)
    assert again.added == first.added
    assert store.read().count() == first.added


def test_cap_keeps_newest_per_keyword(spark, work_dir):
    terms, gaz, store = setup(spark, work_dir)
    rows = [
        (i, SRC, "Flood in Lyon", None, f"https://b.example/{i}", f"2024-03-07T{i:02d}:00:00Z")
        for i in range(10)
    ]
    result = G.ingest_corpus_batch(corpus(spark, rows), terms, gaz, store, AS_OF, 2, 3)
    assert sorted(r["article_id"] for r in result.events.collect()) == [7, 8, 9]


def test_store_url_uniqueness_holds(spark, work_dir):
    terms, gaz, store = setup(spark, work_dir)
    G.backfill_corpus(corpus(spark, ROWS), terms, gaz, store, AS_OF, quarantine_path=f"{work_dir}/quarantine")
    quarantined = spark.read.parquet(f"{work_dir}/quarantine").collect()
    assert sorted((r["item"], r["reason"]) for r in quarantined) == [("2", "no_location"), ("5", "null_source")]
    stored = store.read()
    assert stored.count() == stored.select("url").distinct().count()
    assert stored.where(F.size("locations") == 0).count() == 0
