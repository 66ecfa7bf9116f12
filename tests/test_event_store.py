"""Versions of the event store, series that are run again, daily loads and compaction.

Articles, hosts and places are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazardgeo.operators.monitor import filter_events
from hazardgeo.plans.daily_loads import load_responses_by_day
from hazardgeo.plans.ingest import ingest_corpus_batch, scheduled_ingest_series
from hazardgeo.schemas import STORE
from hazardgeo.sources.event_months import compact_events, read_event_months
from hazardgeo.sources.events import EventStore
from hazardgeo.sources.tables import read_table
from tests.test_ingest import SRC, corpus, setup

FIRST, LAST = dt.date(2024, 3, 2), dt.date(2024, 3, 8)
LATER = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)


def article(number, day=7):
    return (number, SRC, "Flood in Lyon", None, f"https://a.example/{number}", f"2024-03-{day:02}T10:00:00Z")


def rows(spark, numbers, batch_id):
    return spark.range(len(numbers)).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in STORE.fields if f.name not in ("url", "batch_id")],
        F.element_at(F.array(*[F.lit(str(n)) for n in numbers]), (F.col("id") + 1).cast("int")).alias("url"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def urls(frame):
    return sorted(r.url for r in frame.select("url").collect())


def test_a_series_run_again_keeps_its_events(spark, work_dir):
    terms, places, store = setup(spark, work_dir)
    scheduled_ingest_series(corpus(spark, [article(1)]), terms, places, store, FIRST, LAST, first_batch_id=0)
    events, _ = scheduled_ingest_series(corpus(spark, [article(1), article(2)]), terms, places, store, FIRST, LAST, first_batch_id=0)
    assert urls(events) == urls(store.read()) == ["https://a.example/1", "https://a.example/2"]


def test_a_series_keeps_the_ids_of_all_its_runs(spark, work_dir):
    terms, places, store = setup(spark, work_dir)
    scheduled_ingest_series(corpus(spark, [article(1, 2)]), terms, places, store, FIRST, LAST)
    assert store.next_batch_id() == 7
    ingest_corpus_batch(corpus(spark, [article(9)]), terms, places, store, LATER)
    assert urls(store.batch(0, 6)) == []
    assert urls(store.batch(7)) == ["https://a.example/9"]


def test_unpublished_files_are_not_read_and_versions_stay(spark, work_dir):
    store = EventStore(spark, f"{work_dir}/store")
    store.append(rows(spark, [1, 2], 0), 0)
    folder = store.stage(rows(spark, [3], 1).unionByName(rows(spark, [4], 2)))
    assert urls(store.read()) == ["1", "2"]
    store.publish(folder, 1, 1)
    assert urls(EventStore(spark, f"{work_dir}/store").read()) == ["1", "2", "3"]
    store.publish(folder, 2, 2)
    store.append(rows(spark, [5], 0), 0)
    assert urls(store.read()) == ["3", "4", "5"]
    assert [urls(store.read(version=v)) for v in range(4)] == [[], ["1", "2"], ["1", "2", "3"], ["1", "2", "3", "4"]]
    store.append_partitioned(rows(spark, [], 3), 3, 9)
    assert store.next_batch_id() == 10
    assert urls(store.read()) == ["3", "4", "5"]


def test_the_url_index_finds_what_the_events_hold(spark, data_root, work_dir):
    store = EventStore(spark, f"{work_dir}/store", f"{data_root}/odd/disaster_events.parquet")
    store.append(rows(spark, [1, 2], 0), 0)
    shared = store.stage(rows(spark, [3], 1).unionByName(rows(spark, [4], 2)))
    store.publish(shared, 1, 1)
    store.publish(shared, 2, 2)
    store.append_partitioned(rows(spark, [5], 3).unionByName(rows(spark, [6], 4)), 3, 5)
    asked = spark.createDataFrame([(str(n),) for n in range(1, 12)] + [(None,)], "url string").unionByName(store.urls().limit(3))

    def found(**without):
        among, every = (frame.join(asked, "url", "left_semi").distinct() for frame in (store.urls_among(asked, **without), store.urls(**without)))
        assert urls(among) == urls(every)
        unnamed = [frame.where("url is null").distinct().count() for frame in (store.urls_among(asked, **without), store.urls(**without))]
        assert unnamed == [1, 1]
        return [url for url in urls(among) if len(url) < 3]

    assert found() == ["1", "2", "3", "4", "5", "6"]
    store.index_urls()
    assert found() == ["1", "2", "3", "4", "5", "6"]
    store.append(rows(spark, [7], 1), 1)
    store.append(rows(spark, [8], 3), 3)
    assert found() == ["1", "2", "4", "6", "7", "8"]
    assert found(exclude_batch=4) == ["1", "2", "4", "7", "8"]
    store.index_urls()
    assert len(store._url_index()) == 1
    store.index_urls(waiting=0)
    assert len(store._url_index()) == 2
    store.append(rows(spark, [9], 0), 0)
    assert found() == ["4", "6", "7", "8", "9"]


def test_few_urls_read_few_ranges_of_the_index(spark, data_root, work_dir):
    store = EventStore(spark, f"{work_dir}/store", f"{data_root}/odd/disaster_events.parquet")
    store.index_urls()
    few = store.urls().where("url is not null").limit(2)
    known = store.urls_among(few)
    assert "PartitionFilters: [url_range" in known._jdf.queryExecution().executedPlan().toString()
    assert 0 < known.select(F.col("url")).count() < store.urls().distinct().count() / 20


def test_a_daily_load_that_broke_off_is_repeated(spark, data_root, work_dir, monkeypatch):
    tables = [read_table(spark, f"{data_root}/odd", name) for name in ("search_responses", "hazard_terms", "gazetteer")]
    base = f"{data_root}/odd/disaster_events.parquet"
    whole = load_responses_by_day(*tables, EventStore(spark, f"{work_dir}/whole", base), LATER).collect()
    store, publish, left = EventStore(spark, f"{work_dir}/store", base), EventStore.publish, [3]

    def break_off(self, *args):
        left[0] -= 1
        if left[0] < 0:
            raise OSError("made up for the test")
        return publish(self, *args)

    monkeypatch.setattr(EventStore, "publish", break_off)
    with pytest.raises(OSError):
        load_responses_by_day(*tables, store, LATER)
    monkeypatch.undo()
    assert store.read().count() == whole[3].event_count
    assert load_responses_by_day(*tables, store, LATER).collect() == whole
    assert load_responses_by_day(*tables, store, LATER).collect() == whole
    assert store.read().count() == whole[-1].event_count > whole[0].event_count
    assert store.read(version=3).count() == whole[3].event_count


def test_a_week_reads_two_months_at_most(spark, data_root, work_dir):
    events = read_table(spark, f"{data_root}/odd", "disaster_events")
    report = compact_events(events, f"{work_dir}/months", f"{work_dir}/removed").collect()
    months = read_event_months(spark, f"{work_dir}/months")
    removed = spark.read.parquet(f"{work_dir}/removed")
    assert sorted([r.doc_id for r in report] + [x for r in report for x in r.removed_ids]) == sorted(r.doc_id for r in events.collect())
    bounds = {"from_date": "2024-02-27", "to_date": "2024-03-05"}
    found = filter_events(months, **bounds)
    old = filter_events(events, **bounds).join(removed, "doc_id", "left_anti")
    assert sorted(r.doc_id for r in found.collect()) == sorted(r.doc_id for r in old.collect()) != []
    assert "PartitionFilters: [((" in found._jdf.queryExecution().executedPlan().toString()
    files = found.select(F.col("_metadata.file_path").alias("path")).distinct().collect()
    assert {r.path.split("month=")[1].split("/")[0] for r in files} <= {"2024-02", "2024-03", "__HIVE_DEFAULT_PARTITION__"}
    again = compact_events(months.drop("month"), f"{work_dir}/again", f"{work_dir}/none").collect()
    assert {tuple(r.removed_ids) for r in again} == {()}


def test_the_end_day_can_be_included(spark, data_root):
    events = read_table(spark, f"{data_root}/odd", "disaster_events")
    whole = filter_events(events, to_date="2024-02-10", include_end_day=True)
    assert whole.exceptAll(filter_events(events, to_date="2024-02-10")).where("publishedAt like '2024-02-10T%'").count() > 0
    assert whole.where("publishedAt >= '2024-02-11'").count() == 0
