"""Restartable stream ingest over landed files of built articles. Articles,
hosts and places are made up for the tests."""

import datetime as dt

from hazardgeo.schemas import CORPUS, EVENTS, GAZETTEER, HAZARD_TERMS, STORE
from hazardgeo.sources.events import EventStore
from hazardgeo.streaming import ingest_stream
from hazardgeo.streaming.ingest_stream import StreamIngest

SRC = ("w", "Wire")


def article(aid, title, url, landed_day, lang="en", src=SRC):
    landed = dt.datetime(2024, 3, landed_day, 12, 0)
    return (aid, src, None, title, None, url, None, "2024-03-01T00:00:00Z", None, lang, landed)


def land(spark, path, rows):
    spark.createDataFrame(rows, CORPUS).coalesce(1).write.mode("append").parquet(path)


def test_stream_restarts_and_never_stores_a_url_twice(spark, work_dir):
    terms = spark.createDataFrame([(0, "earthquake"), (1, "flood")], HAZARD_TERMS)
    gaz = spark.createDataFrame([("Lyon", "GPE", 45.7, 4.8, "Lyon", 1)], GAZETTEER)
    base = f"{work_dir}/base"
    spark.createDataFrame(
        [("s0", "t", None, None, "https://a.example/stored", None, "2024-01-01", "Wire", "flood",
          [("Lyon", 1.0, 1.0, "Lyon")], "2024-01-01T00:00:00.000000")], EVENTS
    ).write.parquet(base)
    store = EventStore(spark, f"{work_dir}/store", base=base)
    landing = f"{work_dir}/landing"

    def stream():
        return StreamIngest(spark, landing, terms, gaz, store, f"{work_dir}/state", max_files_per_trigger=1)

    land(spark, landing, [
        article(1, "Flood in Lyon", "https://a.example/1", 1),
        article(2, "Flood in Lyon", "https://a.example/stored", 1),
        article(3, "Flood in Lyon", "https://a.example/3", 1, lang="fr"),
    ])
    land(spark, landing, [article(4, "Earthquake near Lyon", "https://a.example/1", 2)])
    first = stream()
    first.run_available()
    land(spark, landing, [
        article(5, "Flood in Lyon", "https://a.example/5", 3),
        article(6, "Flood in Lyon", "https://a.example/5", 3, src=None),
    ])
    second = stream()
    second.run_available()
    second.run_available()

    got = {(r["url"], r["article_id"], r["disaster_type"]) for r in second.stored_events().collect()}
    assert got == {("https://a.example/1", 1, "flood"), ("https://a.example/5", 5, "flood")}
    counts = {r["disaster_type"]: r["event_count"] for r in second.type_counts().collect()}
    assert counts == {"flood": 2}
    metrics = {r["disaster_type"]: tuple(r)[1:] for r in second.metrics().collect()}
    assert metrics == {"earthquake": (1, 1, 0), "flood": (4, 3, 2)}
    assert second.batch_metrics().count() == 3
    assert second.ticker().collect()[0]["ticker"] == "FLOOD: Flood in Lyon | FLOOD: Flood in Lyon"


def test_replayed_micro_batch_adds_nothing(spark, work_dir):
    terms = spark.createDataFrame([(0, "earthquake"), (1, "flood")], HAZARD_TERMS)
    gaz = spark.createDataFrame([("Lyon", "GPE", 45.7, 4.8, "Lyon", 1)], GAZETTEER)
    store = EventStore(spark, f"{work_dir}/store")
    stream = StreamIngest(spark, f"{work_dir}/landing", terms, gaz, store, f"{work_dir}/state")
    batch = spark.createDataFrame([
        article(1, "Flood in Lyon", "https://a.example/1", 1),
        article(2, "Earthquake in Lyon", "https://a.example/2", 1),
    ], CORPUS)
    stream.process_batch(batch, 0)
    first = sorted(tuple(r)[:3] for r in stream.stored_events().collect())
    stream.process_batch(batch, 0)
    assert sorted(tuple(r)[:3] for r in stream.stored_events().collect()) == first
    assert len(first) == 2
    stream.process_batch(batch, 1)
    assert sorted(tuple(r)[:3] for r in stream.stored_events().collect()) == first


def test_only_articles_that_may_become_events_bring_their_texts(spark, work_dir, monkeypatch):
    terms = spark.createDataFrame([(0, "earthquake"), (1, "flood")], HAZARD_TERMS)
    gaz = spark.createDataFrame([("Lyon", "GPE", 45.7, 4.8, "Lyon", 1)], GAZETTEER)
    stream = StreamIngest(spark, f"{work_dir}/landing", terms, gaz, EventStore(spark, f"{work_dir}/store"), f"{work_dir}/state")
    moved, with_texts = [], ingest_stream.with_texts

    def recorded(chosen, articles):
        moved.append(({r["article_id"] for r in articles.collect()}, set(chosen.columns)))
        return with_texts(chosen, articles)

    monkeypatch.setattr(ingest_stream, "with_texts", recorded)
    stream.process_batch(spark.createDataFrame([
        article(1, "Flood in Lyon", "https://a.example/1", 1),
        article(2, "Market day in Lyon", "https://a.example/2", 1),
        article(3, "Flood in Lyon", "https://a.example/3", 1, lang="fr"),
    ], CORPUS), 0)
    (ids, columns), = moved
    assert ids == {1}
    assert not columns & {"title", "source", "publishedAt"}
    stored = stream.stored_events().collect()
    assert [(r["article_id"], r["title"], r["publishedAt"], r["source"]) for r in stored] == [
        (1, "Flood in Lyon", "2024-03-01T00:00:00Z", "Wire")]


def test_ticker_orders_events_without_their_titles(spark, work_dir):
    terms = spark.createDataFrame([(0, "earthquake"), (1, "flood")], HAZARD_TERMS)
    gaz = spark.createDataFrame([("Lyon", "GPE", 45.7, 4.8, "Lyon", 1)], GAZETTEER)
    stream = StreamIngest(spark, f"{work_dir}/landing", terms, gaz, EventStore(spark, f"{work_dir}/store"), f"{work_dir}/state")
    stream.process_batch(spark.createDataFrame([
        article(1, "Flood in Lyon", "https://a.example/1", 3),
        article(2, "Earthquake in Lyon", "https://a.example/2", 2),
    ], CORPUS), 0)
    stream.process_batch(spark.createDataFrame([article(3, "Flood near Lyon", "https://a.example/3", 1)], CORPUS), 1)
    ticker = stream.ticker(2)
    assert tuple(ticker.collect()[0]) == ("FLOOD: Flood near Lyon | EARTHQUAKE: Earthquake in Lyon", 2)
    plan = ticker._jdf.queryExecution().optimizedPlan().toString()
    kept = [line for line in plan[plan.index("Sort ["):].splitlines() if "Project [" in line]
    assert kept and not any("title" in line for line in kept)


def test_streams_and_batch_runs_share_a_store(spark, work_dir):
    store = EventStore(spark, f"{work_dir}/store")
    nothing = spark.createDataFrame([], STORE)

    def stream_base(state):
        return StreamIngest(spark, f"{work_dir}/landing", None, None, store, f"{work_dir}/{state}").batch_base

    first, second = stream_base("first"), stream_base("second")
    assert first == stream_base("first") != second
    store.append(nothing, first + 1, count=False)
    assert store.next_batch_id() == 0
    store.append(nothing, 0, count=False)  # stores nothing, but uses up its id
    assert store.next_batch_id() == 1
