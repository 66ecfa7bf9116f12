"""Monitoring-page figures on built events, empty and tied inputs included.
Events are made up for the tests."""

from hazardgeo.operators import monitor as M
from hazardgeo.schemas import EVENTS


def loc(name):
    return (name, 1.0, 2.0, name)


def events(spark, rows):
    full = [
        (doc, title, None, None, f"https://x.example/{doc}", None, pub, "Wire", typ, locs, "2024-01-01T00:00:00.000000")
        for doc, title, pub, typ, locs in rows
    ]
    return spark.createDataFrame(full, EVENTS)


ROWS = [
    ("a1", "Quake hits A", "2024-03-07T23:59:59Z", "earthquake", [loc("A"), loc("B")]),
    ("a2", "Flood in C", "2024-03-02T10:00:00Z", "flood", [loc("C")]),
    ("a3", "Flood in D", "2024-03-08T00:00:00Z", "flood", [loc("D")]),
    ("a0", None, "2024-03-05T00:00:00Z", None, []),
    ("a4", "Old", "2024-01-01T00:00:00Z", "flood", [loc("E")]),
    ("a5", "Junk date", None, "flood", [loc("F")]),
]


def test_filter_excludes_the_end_day_and_ignores_all(spark):
    df = events(spark, ROWS)
    got = {r["doc_id"] for r in M.filter_events(df, "All", "2024-03-01", "2024-03-08").collect()}
    assert got == {"a1", "a2", "a0"}
    typed = {r["doc_id"] for r in M.filter_events(df, "flood", "", None).collect()}
    assert typed == {"a2", "a3", "a4", "a5"}


def test_kpis_over_filtered_rows(spark):
    filtered = M.filter_events(events(spark, ROWS), "All", "2024-03-01", "2024-03-08")
    row = M.dashboard_kpis(filtered).collect()
    assert [tuple(r) for r in row] == [(3, 3, "Unknown", "Earthquake")]


def test_kpis_with_no_events(spark):
    empty = M.filter_events(events(spark, ROWS), "volcano", None, None)
    assert [tuple(r) for r in M.dashboard_kpis(empty).collect()] == [(0, 0, None, None)]
    assert [tuple(r) for r in M.most_common_type(empty).collect()] == [(None, None)]
    assert [tuple(r) for r in M.most_recent_type(empty).collect()] == [(None, None)]
    assert [tuple(r) for r in M.active_ticker(empty).collect()] == [("", 0)]


def test_most_common_tie_goes_to_first_stored_type(spark):
    rows = [
        ("b2", "x", "2024-03-02", "flood", [loc("A")]),
        ("b1", "y", "2024-03-02", "earthquake", [loc("A")]),
        ("b3", "z", "2024-03-02", "earthquake", [loc("A")]),
        ("b0", "w", "2024-03-02", "flood", [loc("A")]),
    ]
    got = M.most_common_type(events(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("Flood", 2)]


def test_ticker_is_storage_order_with_placeholders(spark):
    recent = events(spark, ROWS).where("doc_id in ('a2', 'a0', 'a1')")
    got = M.active_ticker(recent).collect()[0]
    assert got["ticker"] == "UNKNOWN:  | EARTHQUAKE: Quake hits A | FLOOD: Flood in C"
    assert got["item_count"] == 3


def test_markers_one_per_location_with_colour(spark):
    got = M.map_markers(events(spark, ROWS[:2])).collect()
    assert sorted((r["doc_id"], r["position"], r["color"], r["tooltip"]) for r in got) == [
        ("a1", 0, "red", "A - earthquake"),
        ("a1", 1, "red", "B - earthquake"),
        ("a2", 0, "blue", "C - flood"),
    ]
