"""The whole-page jobs agree with the single reports they bundle."""

import json
import os
from collections import Counter

from hazardgeo.operators.insights import zero_filled_grid
from hazardgeo.plans import jobs
from hazardgeo.plans.reports import home_dashboard, home_page
from hazardgeo.schemas import EVENTS
from hazardgeo.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insights_report_bundles_the_six_reports(spark, data_root):
    folder = os.path.join(data_root, "odd")
    long = jobs.run_insights_report(spark, folder)

    def part(name):
        return sorted(
            (r["rank"], r["key"], r["subkey"], r["event_count"])
            for r in long.where(long.report == name).collect()
        )

    assert part("type_distribution") == sorted(
        (None, r[0], None, r[1]) for r in rows(jobs.run_type_distribution(spark, folder)))
    assert part("top_sources") == sorted(
        (r[0], r[1], None, r[2]) for r in rows(jobs.run_top_sources(spark, folder)))
    assert part("monthly_trends") == sorted(
        (None, r[0], r[1], r[2]) for r in rows(jobs.run_monthly_trends(spark, folder)))
    assert part("weekday_distribution") == sorted(
        (r[0], r[1], None, r[2]) for r in rows(jobs.run_weekday_distribution(spark, folder)))
    assert part("top_countries") == sorted(
        (r[0], r[1], None, r[2]) for r in rows(jobs.run_top_countries(spark, folder)))
    assert part("country_type_breakdown") == sorted(
        (None, r[0], r[1], r[2]) for r in rows(jobs.run_country_type_breakdown(spark, folder)))


def test_home_dashboard_summary_matches_its_parts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    events = read_table(spark, folder, "disaster_events")
    summary = home_page(events, jobs.DEFAULT_AS_OF, jobs.details_request(events)).summary().collect()
    assert len(summary) == 1
    got = summary[0]
    kpis = jobs.run_dashboard_kpis(spark, folder).collect()[0]
    assert (got["total_events"], got["affected_locations"], got["most_common"], got["most_recent"]) == tuple(kpis)
    assert got["table_rows"] == got["total_events"]
    assert got["marker_count"] == got["affected_locations"]
    ticker = jobs.run_active_ticker(spark, folder).collect()[0]
    assert (got["ticker"], got["ticker_items"]) == tuple(ticker)
    sections = {"marker": got["marker_count"], "table_row": got["table_rows"], "detail_card": got["detail_cards"]}
    elements = jobs.run_home_dashboard(spark, folder).collect()
    assert Counter(r["section"] for r in elements) == Counter({"figures": 1, "ticker": 1, **sections})


def test_home_dashboard_holds_the_page_content(spark):
    # An event made up for the test.
    event = ("a0", "Flood in Lyon", "High water", None, "https://x.example/a0", None, "2024-03-05T00:00:00Z", "Wire",
             "flood", [("Lyon", 45.7, 4.8, "Lyon")], "x")
    events = spark.createDataFrame([event], EVENTS)
    page = home_dashboard(events, jobs.DEFAULT_AS_OF, events.select("doc_id"))
    fields = {r["section"]: json.loads(r["fields"]) for r in page.collect()}
    assert fields["marker"]["color"] == "blue" and fields["marker"]["latitude"] == 45.7
    assert fields["detail_card"]["description"] == "High water" and fields["detail_card"]["type_label"] == "Flood"
    assert fields["table_row"]["places"] == "Lyon"
    assert fields["ticker"]["ticker"] == "FLOOD: Flood in Lyon"
    assert fields["figures"]["total_events"] == 1


def test_type_month_and_weekday_totals_agree(spark, data_root):
    folder = os.path.join(data_root, "odd")
    facts = jobs.run_event_facts(spark, folder)
    typed = facts.where(facts.disaster_type.isNotNull()).count()
    assert sum(r["event_count"] for r in jobs.run_type_distribution(spark, folder).collect()) == typed
    assert sum(r["event_count"] for r in jobs.run_monthly_trends(spark, folder).collect()) == typed
    weekdays = jobs.run_weekday_distribution(spark, folder).collect()
    assert sum(r["event_count"] or 0 for r in weekdays) == facts.count()
    assert [r["weekday"] for r in weekdays] == ["Monday", "Tuesday", "Wednesday", "Thursday",
                                                 "Friday", "Saturday", "Sunday"]


def test_month_grid_takes_any_type_names(spark):
    counts = spark.createDataFrame(
        [("2024-01", "flood", 2), ("2024-01", "Flood", 1), ("2024-02", "a`b.c", 3), ("2024-02", "month_year", 4)],
        "month_year string, disaster_type string, event_count bigint",
    )
    grid = {tuple(r)[:2]: r["event_count"] for r in zero_filled_grid(counts).collect()}
    assert len(grid) == 8
    assert {k: v for k, v in grid.items() if v} == {(m, t): n for m, t, n in map(tuple, counts.collect())}
    assert zero_filled_grid(counts.limit(0)).collect() == []
