"""Incidents, first reports, situation reports and refreshed places on made-up events."""

import datetime as dt
import random

from hazardgeo.operators.country_situation import country_situation_report
from hazardgeo.operators.first_reports import source_first_reports
from hazardgeo.operators.incidents import disaster_incidents
from hazardgeo.plans import jobs
from hazardgeo.plans.refresh import refresh_event_locations
from hazardgeo.schemas import CORPUS, EVENTS, GAZETTEER, HAZARD_TERMS
from hazardgeo.sources.tables import read_table


def event(doc_id, published, places=("Lyon",), kind="flood", source="Wire", url=None, title=None, address=None):
    locations = [(name, 1.0, 2.0, address) for name in places]
    return (doc_id, title, None, None, url, None, published, source, kind, locations, "2024-01-01T00:00:00.000000")


def test_exactly_the_pause_does_not_split(spark):
    rows = [
        event("a", "2023-12-30T12:00:00Z"),
        event("c", "2024-01-01T12:00:00Z", ("Lyon", "Nice", "Lyon"), source="Post"),
        event("b", "2024-01-01T12:00:00Z", source=None),
        event("d", "2024-01-03T12:00:01Z"),
        event("e", "2024-01-03T12:00:01Z", kind=None),
        event("f", "soon"),
    ]
    got = disaster_incidents(spark.createDataFrame(rows, EVENTS)).orderBy("place", "started_at").collect()
    at = lambda day, second=0: dt.datetime(2024, 1, 1, 12, 0, second) + dt.timedelta(days=day)
    assert [tuple(r) for r in got] == [
        ("Lyon", "flood", at(-2), at(0), 3, 2, "a"),
        ("Lyon", "flood", at(2, 1), at(2, 1), 1, 1, "d"),
        ("Nice", "flood", at(0), at(0), 1, 1, "c"),
    ]


def test_incidents_of_a_busy_place_equal_walking_through_it(spark):
    rng = random.Random(6)
    start, hours = dt.datetime(2023, 11, 1), sorted(rng.choice([rng.randrange(4000), rng.randrange(300)]) for _ in range(400))
    rows = [event(f"{i:03}", f"{(start + dt.timedelta(hours=h)).isoformat()}Z", source=str(h % 7)) for i, h in enumerate(hours)]
    want = []
    for i, hour in enumerate(hours):
        if not want or hour - want[-1][1] > 48:
            want.append([hour, hour, 0, set()])
        want[-1][1] = hour
        want[-1][2] += 1
        want[-1][3].add(hour % 7)
    got = disaster_incidents(spark.createDataFrame(rows, EVENTS).repartition(7)).orderBy("started_at").collect()
    assert [((r.started_at - start).total_seconds() / 3600, (r.ended_at - start).total_seconds() / 3600, r.event_count, r.source_count) for r in got] == [
        (a, b, n, len(sources)) for a, b, n, sources in want
    ]


def test_situation_counts_both_days_in_full(spark):
    rows = [
        event("a", "2024-03-01T00:00:00Z", ("Lyon, France", "Nice, France"), title="First"),
        event("b", "2024-03-02T23:59:59Z", ("Nice, France",), kind="storm", title="Last"),
        event("c", "2024-03-02T23:59:59Z", ("Paris",), kind="storm", address="Rue 1, Paris, France"),
        event("d", "2024-02-28T00:00:00Z", ("Oslo, Norway", "Lyon, France")),
        event("e", "2024-02-27T23:59:59Z", ("Lyon, France",)),
        event("f", "2024-03-03T00:00:00Z", ("Oslo, Norway",)),
        event("g", "2024-03-01", ("Rome",), kind=None, address=""),
    ]
    got = country_situation_report(spark.createDataFrame(rows, EVENTS), dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    assert sorted(map(tuple, got.collect())) == [
        ("France", 3, 1, "storm", 3, "b", "Last"),
        ("Rome", 1, 0, None, 1, "g", None),
    ]


def test_the_earliest_report_of_either_key_is_credited(spark):
    link = "https://a.example/1"
    rows = [
        event("a", "2024-03-01T10:00:00Z", url=f"{link}/?utm=1", source="Wire"),
        event("b", "2024-03-01T12:00:00Z", source="Post"),
        event("c", "2024-03-02", ("Nice",), source="Late"),
        event("d", "junk", ("Nice",), source="Late"),
    ]
    landed = dt.datetime(2024, 3, 9)
    articles = [
        (1, (None, "Early"), None, "x", None, link, None, "2024-02-28T00:00:00Z", None, "fr", landed),
        (2, (None, "Dawn"), None, "Flood in Lyon", None, None, None, "2024-03-01T05:00:00Z", None, None, landed),
        (2, (None, "Dawn"), None, "Flood in Lyon", None, None, None, "2024-03-01T05:00:00Z", None, None, landed),
        (3, (None, "Date"), None, "Flood in Lyon", None, None, None, "2024-03-01", None, None, landed),
        (4, None, None, "Flood in Nice", None, None, None, "2024-03-02T05:00:00Z", None, None, landed),
    ]
    gazetteer = spark.createDataFrame([("Lyon", "GPE", 45.7, 4.8, "Lyon", 1), ("Nice", "GPE", 43.7, 7.2, "Nice", 1)], GAZETTEER)
    terms = spark.createDataFrame([(0, "flood")], HAZARD_TERMS)
    got = source_first_reports(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(articles, CORPUS), terms, gazetteer)
    assert dict(map(tuple, got.collect())) == {"Early": 1, "Dawn": 1, "Wire": 0, "Post": 0}


def test_a_second_refresh_changes_nothing(spark, data_root, work_dir):
    folder = f"{data_root}/odd"
    events, gazetteer = read_table(spark, folder, "disaster_events"), read_table(spark, folder, "gazetteer")
    first = refresh_event_locations(events, gazetteer, f"{work_dir}/second")
    assert first.where("size(added_names) > 0").count() > 0
    version = spark.read.schema(EVENTS).parquet(f"{work_dir}/second")
    assert version.drop("locations").exceptAll(events.drop("locations")).count() == 0
    again = refresh_event_locations(version, gazetteer, f"{work_dir}/third")
    assert again.where("size(added_names) + size(removed_names) > 0").count() == 0
    assert spark.read.schema(EVENTS).parquet(f"{work_dir}/third").exceptAll(version).count() == 0


def test_the_matchers_own_mentions_give_the_backfill(spark, data_root):
    folder = f"{data_root}/odd"
    mentions = jobs.run_extract_locations(spark, folder)
    extra = spark.createDataFrame([(-5, "Lyon"), (None, None)], "article_id long, name string")
    supplied = jobs.run_ingest_supplied_mentions(spark, folder, mentions.unionByName(mentions).unionByName(extra), as_of=jobs.DEFAULT_AS_OF)
    backfill = jobs.run_backfill_corpus(spark, folder)
    assert supplied.count() > 0
    assert supplied.exceptAll(backfill).count() == backfill.exceptAll(supplied).count() == 0
