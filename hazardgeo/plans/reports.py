"""Whole-page report jobs: the insights page and the monitoring page.

Both derive their working table once and cut its lineage with a reliable
checkpoint (written below ``spark.checkpoint.dir``), so every report reads the
same narrow, already filtered rows, and a lost executor recomputes from the
checkpoint instead of the raw store.

Insights run two scans of the derived facts: one grouping-sets aggregation for
the type, source, month-by-type and weekday counts, and one over the exploded
countries for the country and country-by-type counts. Every top-k and grid is
then built from those small aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgeo.functions.time import date_text
from hazardgeo.operators import insights as I
from hazardgeo.operators import monitor as M

REPORT_SCHEMA = "report string, rank bigint, key string, subkey string, event_count bigint"


@dataclass
class InsightReports:
    """The six insight reports over one derivation of the facts."""

    facts: DataFrame
    type_distribution: DataFrame
    top_sources: DataFrame
    monthly_trends: DataFrame
    weekday_distribution: DataFrame
    top_countries: DataFrame
    country_type_breakdown: DataFrame

    def long_table(self) -> DataFrame:
        """All reports stacked as (report, rank, key, subkey, event_count)."""
        none_l = F.lit(None).cast("long")
        none_s = F.lit(None).cast("string")
        parts = [
            self.type_distribution.select(
                F.lit("type_distribution").alias("report"), none_l.alias("rank"),
                F.col("disaster_type").alias("key"), none_s.alias("subkey"), "event_count"),
            self.top_sources.select(
                F.lit("top_sources").alias("report"), "rank",
                F.col("source").alias("key"), none_s.alias("subkey"), "event_count"),
            self.monthly_trends.select(
                F.lit("monthly_trends").alias("report"), none_l.alias("rank"),
                F.col("month_year").alias("key"), F.col("disaster_type").alias("subkey"),
                "event_count"),
            self.weekday_distribution.select(
                F.lit("weekday_distribution").alias("report"),
                F.col("day_index").cast("long").alias("rank"),
                F.col("weekday").alias("key"), none_s.alias("subkey"), "event_count"),
            self.top_countries.select(
                F.lit("top_countries").alias("report"), "rank",
                F.col("country").alias("key"), none_s.alias("subkey"), "event_count"),
            self.country_type_breakdown.select(
                F.lit("country_type_breakdown").alias("report"), none_l.alias("rank"),
                F.col("country").alias("key"), F.col("disaster_type").alias("subkey"),
                "event_count"),
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def insight_reports(events: DataFrame, top_sources_k: int = 10, top_countries_k: int = 15,
                    breakdown_k: int = 5) -> InsightReports:
    """Derive the facts once (checkpointed) and build all six reports from two
    aggregation scans."""
    facts = I.event_facts(events).select(
        "doc_id", "disaster_type", "source", "published_ts", "month_year", "weekday", "countries"
    ).checkpoint()

    # One scan: counts per type, per source, per (month, type) and per weekday.
    grouped = _grouping_set_counts(facts)

    def level(gid: int) -> DataFrame:
        return grouped.where(F.col("gid") == F.lit(gid))

    type_counts = level(0).where(F.col("disaster_type").isNotNull()).select(
        "disaster_type", "event_count")
    source_counts = level(1).where(F.col("source").isNotNull()).select("source", "event_count")
    month_type_counts = level(2).where(F.col("disaster_type").isNotNull()).select(
        "month_year", "disaster_type", "event_count")
    weekday_counts = level(3).select("weekday", "event_count")

    countries = I.event_countries(facts)
    # One scan over the exploded countries: per country, and per (country, type).
    country_counts = countries.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("event_count"))
    top_c = I.ranked_top(country_counts, "country", top_countries_k)
    top5 = I.ranked_top(country_counts, "country", breakdown_k).select("country")
    breakdown = (
        countries.where(F.col("disaster_type").isNotNull())
        .join(F.broadcast(top5), "country", "left_semi")
        .groupBy("country", "disaster_type")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )
    return InsightReports(
        facts=facts,
        type_distribution=type_counts,
        top_sources=I.ranked_top(source_counts, "source", top_sources_k),
        monthly_trends=I.zero_filled_grid(month_type_counts),
        weekday_distribution=I.weekdays_from_counts(facts.sparkSession, weekday_counts),
        top_countries=top_c,
        country_type_breakdown=breakdown,
    )


def _grouping_set_counts(facts: DataFrame) -> DataFrame:
    """Counts for four groupings in one aggregation: gid 0 per type, 1 per
    source, 2 per (month, type), 3 per weekday. Null keys inside a level are
    real null values, told apart from rolled-up columns by gid."""
    keyed = facts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("gid"), F.col("disaster_type"),
                         F.lit(None).cast("string").alias("source"),
                         F.lit(None).cast("string").alias("month_year"),
                         F.lit(None).cast("string").alias("weekday")),
                F.struct(F.lit(1).alias("gid"), F.lit(None).cast("string").alias("disaster_type"),
                         F.col("source"), F.lit(None).cast("string").alias("month_year"),
                         F.lit(None).cast("string").alias("weekday")),
                F.struct(F.lit(2).alias("gid"), F.col("disaster_type"),
                         F.lit(None).cast("string").alias("source"), F.col("month_year"),
                         F.lit(None).cast("string").alias("weekday")),
                F.struct(F.lit(3).alias("gid"), F.lit(None).cast("string").alias("disaster_type"),
                         F.lit(None).cast("string").alias("source"),
                         F.lit(None).cast("string").alias("month_year"), F.col("weekday")),
            )
        ).alias("g")
    ).select("g.*")
    return keyed.groupBy("gid", "disaster_type", "source", "month_year", "weekday").agg(
        F.count(F.lit(1)).cast("long").alias("event_count")
    ).checkpoint()


def insights_report(events: DataFrame) -> DataFrame:
    """The whole insights job as one long table (see ``InsightReports``)."""
    return insight_reports(events).long_table()


@dataclass
class HomePage:
    """Every data product of the monitoring page for one filter."""

    filtered: DataFrame
    kpis: DataFrame
    markers: DataFrame
    table: DataFrame
    details: DataFrame
    ticker: DataFrame

    def summary(self) -> DataFrame:
        """One row: the four KPIs, the number of markers, table rows and detail
        cards, and the ticker text with its item count."""
        counts = self.markers.agg(F.count(F.lit(1)).cast("long").alias("marker_count"))
        rows = self.table.agg(F.count(F.lit(1)).cast("long").alias("table_rows"))
        cards = self.details.agg(F.count(F.lit(1)).cast("long").alias("detail_cards"))
        ticker = self.ticker.select("ticker", F.col("item_count").alias("ticker_items"))
        return M.combine_single_rows([self.kpis, counts, rows, cards, ticker])

    def elements(self) -> DataFrame:
        """One row per element of the page: its section, the event it shows (null
        for figures and ticker) and its fields as a JSON object."""
        sections = {
            "figures": self.kpis,
            "marker": self.markers,
            "table_row": self.table,
            "detail_card": self.details,
            "ticker": self.ticker,
        }
        parts = [
            rows.select(
                F.lit(section).alias("section"),
                (F.col("doc_id") if "doc_id" in rows.columns else F.lit(None).cast("string")).alias("doc_id"),
                F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("fields"),
            )
            for section, rows in sections.items()
        ]
        return reduce(DataFrame.unionByName, parts)


def home_page(
    events: DataFrame,
    as_of: datetime,
    detail_ids: DataFrame,
    disaster_type: str | None = "All",
    from_date: str | None = None,
    to_date: str | None = None,
    ticker_days: int = 7,
) -> HomePage:
    """The monitoring page over one filtered, checkpointed scan.

    Default bounds are the page's: from date(as_of) minus seven days to
    date(as_of), end day excluded by string comparison. The ticker reads the
    recent events independently of the page filter, as the page does.
    """
    from_date = date_text(as_of, 7) if from_date is None else from_date
    to_date = date_text(as_of) if to_date is None else to_date
    filtered = M.filter_events(events, disaster_type, from_date, to_date).checkpoint()
    return HomePage(
        filtered=filtered,
        kpis=M.dashboard_kpis(filtered),
        markers=M.map_markers(filtered),
        table=M.event_table(filtered),
        details=M.event_details(filtered, detail_ids),
        ticker=M.active_ticker(M.recent_events(events, as_of, ticker_days)),
    )


def home_dashboard(events: DataFrame, as_of: datetime, detail_ids: DataFrame) -> DataFrame:
    """All elements of the monitoring page (see ``HomePage.elements``)."""
    return home_page(events, as_of, detail_ids).elements()
