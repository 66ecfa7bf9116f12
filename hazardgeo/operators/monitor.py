"""The monitoring page's data: filtered events, headline figures, markers,
table, detail cards and the ticker.

Dates compare as plain strings, as the store keeps publication times as text:
with to_date '2024-01-08' an event at '2024-01-08T00:00:00Z' is excluded, so
the whole end day is out. All three predicates are simple comparisons that
reach the Parquet scan. Every single-row figure is a global aggregate, which
returns exactly one row even when nothing matches.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgeo.functions.display import location_count, location_names, marker_color
from hazardgeo.functions.text import (
    capitalize,
    capitalize_sql,
    country_of,
    country_sql,
    ticker_label,
    tooltip,
)
from hazardgeo.functions.time import iso_bound


def _given(value: str | None) -> bool:
    return value is not None and value != ""


def filter_condition(
    disaster_type: str | None = None,
    from_date: str | None = None,
    to_date: str | None = None,
    include_end_day: bool = False,
) -> Column:
    """AND of the optional type and string date bounds; unset values and the
    type 'All' add no condition. With ``include_end_day``, ``to_date`` is a date
    (yyyy-MM-dd) and texts of that whole day count."""
    cond = F.lit(True)
    if _given(disaster_type) and disaster_type != "All":
        cond = cond & (F.col("disaster_type") == F.lit(disaster_type))
    if _given(from_date):
        cond = cond & (F.col("publishedAt") >= F.lit(from_date))
    if _given(to_date) and include_end_day:
        next_day = date.fromisoformat(to_date) + timedelta(days=1)
        cond = cond & (F.col("publishedAt") < F.lit(next_day.isoformat()))
    elif _given(to_date):
        cond = cond & (F.col("publishedAt") <= F.lit(to_date))
    return cond


def month_condition(from_date: str | None, to_date: str | None) -> Column:
    """The months that texts within the bounds can begin with, and events without a month."""
    cond = F.lit(True)
    if _given(from_date):
        cond = cond & (F.col("month") >= F.lit(from_date[:7]))
    if _given(to_date):
        cond = cond & (F.col("month") <= F.lit(to_date[:7]))
    return cond | F.col("month").isNull()


def filter_events(
    events: DataFrame,
    disaster_type: str | None = None,
    from_date: str | None = None,
    to_date: str | None = None,
    include_end_day: bool = False,
) -> DataFrame:
    """Stored events matching the optional type and publication-date bounds.

    Of a table stored by month only the months in question are read."""
    found = events.where(filter_condition(disaster_type, from_date, to_date, include_end_day))
    return found.where(month_condition(from_date, to_date)) if "month" in events.columns else found


def recent_events(events: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Events published at or after ``as_of`` minus ``days`` (string order), no
    upper bound."""
    return events.where(F.col("publishedAt") >= F.lit(iso_bound(as_of, days)))


def event_table(filtered: DataFrame) -> DataFrame:
    """One listing row per event with its place names joined by ', '."""
    return filtered.select(
        "doc_id",
        "title",
        "disaster_type",
        location_names(F.col("locations"), ", ").alias("places"),
        "publishedAt",
        "source",
    )


def _nonempty(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def event_details(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Detail cards for the requested doc_ids; unknown ids give nothing and a
    repeated request gives one card."""
    wanted = events.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return wanted.select(
        "doc_id",
        "title",
        capitalize(F.col("disaster_type")).alias("type_label"),
        "publishedAt",
        "source",
        location_names(F.col("locations"), ", ").alias("places"),
        "url",
        _nonempty(F.col("description")).alias("description"),
        _nonempty(F.col("urlToImage")).alias("urlToImage"),
    )


def map_markers(events: DataFrame) -> DataFrame:
    """One map point per event and location, with colour, tooltip and popup."""
    points = events.select(
        "doc_id",
        "title",
        "disaster_type",
        "publishedAt",
        "url",
        F.posexplode("locations").alias("position", "loc"),
    )
    return points.select(
        "doc_id",
        F.col("position").cast("long").alias("position"),
        F.col("loc.latitude").alias("latitude"),
        F.col("loc.longitude").alias("longitude"),
        marker_color(F.col("disaster_type")).alias("color"),
        tooltip(F.col("loc.name"), F.col("disaster_type")).alias("tooltip"),
        "title",
        "disaster_type",
        "publishedAt",
        "url",
    )


def total_events(filtered: DataFrame) -> DataFrame:
    """One row: the number of filtered events."""
    return filtered.agg(F.count(F.lit(1)).cast("long").alias("total_events"))


def affected_locations(filtered: DataFrame) -> DataFrame:
    """One row: location mentions summed over events (not distinct places)."""
    return filtered.agg(
        F.coalesce(F.sum(location_count(F.col("locations"))), F.lit(0))
        .cast("long")
        .alias("affected_locations")
    )


def type_counts(filtered: DataFrame) -> DataFrame:
    """Per type (null as 'unknown'): events, earliest doc_id and location
    mentions. Partial aggregation keeps the shuffle to one row per type and
    task, however skewed the types are."""
    return filtered.groupBy(
        F.coalesce(F.col("disaster_type"), F.lit("unknown")).alias("t")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("doc_id").alias("first_doc"),
        F.sum(location_count(F.col("locations"))).alias("mentions"),
    )


def _winning_type(counts: DataFrame) -> DataFrame:
    """One row (type_label, event_count): the most frequent type, ties to the
    type whose earliest event comes first; nulls when there are no types."""
    winner = counts.agg(
        F.min_by(F.struct("t", "n"), F.struct((-F.col("n")).alias("neg_n"), "first_doc")).alias("w")
    )
    return winner.select(
        capitalize(F.col("w.t")).alias("type_label"),
        F.col("w.n").cast("long").alias("event_count"),
    )


def most_common_type(filtered: DataFrame) -> DataFrame:
    """One row: the most frequent type (null as 'unknown'), capitalised.

    Ties go to the type whose earliest event (smallest doc_id) comes first.
    """
    return _winning_type(type_counts(filtered))


def _latest(filtered: DataFrame) -> DataFrame:
    """The event with the greatest publishedAt text, ties to the smallest
    doc_id; a distributed top-1 (one row per task reaches the final merge)."""
    return filtered.orderBy(F.col("publishedAt").desc_nulls_last(), F.col("doc_id").asc()).limit(1)


def most_recent_type(filtered: DataFrame) -> DataFrame:
    """One row: doc_id and capitalised type of the event with the greatest
    publishedAt text (null never wins unless all are null; ties to the
    smallest doc_id). No events gives one row of nulls."""
    return _latest(filtered).agg(
        F.first("doc_id").alias("doc_id"),
        F.first(capitalize(F.coalesce(F.col("disaster_type"), F.lit("unknown")))).alias(
            "type_label"
        ),
    )


def combine_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Columns of several one-row frames side by side in one row.

    Each frame is padded with typed nulls for the others' columns, stacked and
    reduced with ``max``, which ignores the padding; no join is planned.
    """
    fields = []
    for frame in frames:
        fields += [(f.name, f.dataType.simpleString()) for f in frame.schema.fields]
    names = [n for n, _ in fields]
    parts = []
    for frame in frames:
        own = set(frame.columns)
        parts.append(
            frame.select(
                *[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields]
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def dashboard_kpis(filtered: DataFrame) -> DataFrame:
    """The four headline figures in one row, from the same filtered rows.

    Total, affected locations and the most common type all come from one
    per-type aggregation; the most recent type is a distributed top-1.
    """
    counts = type_counts(filtered)
    totals = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("affected_locations"),
    )
    common = _winning_type(counts).select(F.col("type_label").alias("most_common"))
    recent = most_recent_type(filtered).select(F.col("type_label").alias("most_recent"))
    return combine_single_rows([totals, common, recent])


def active_ticker(recent: DataFrame, k: int = 10) -> DataFrame:
    """One row: the ``k`` recent events with the smallest doc_id (storage
    order), as 'TYPE: title' joined by ' | ', and how many there are."""
    first = recent.orderBy("doc_id").limit(k).select(
        "doc_id", ticker_label(F.col("disaster_type"), F.col("title")).alias("label")
    )
    items = F.sort_array(F.collect_list(F.struct("doc_id", "label")))
    return first.agg(
        F.array_join(F.transform(items, lambda x: x["label"]), " | ").alias("ticker"),
        F.count(F.lit(1)).cast("long").alias("item_count"),
    )


def location_matches(locations: Column, place: str) -> Column:
    """Number of elements named ``place`` or whose country is ``place``."""
    return F.size(
        F.filter(
            locations,
            lambda loc: (loc["name"] == F.lit(place)) | (country_of(loc["name"]) == F.lit(place)),
        )
    ).cast("long")


def filter_events_by_location(events: DataFrame, place: str) -> DataFrame:
    """Events naming ``place`` as a location name or as its country."""
    matched = events.select(
        "doc_id", "disaster_type", "publishedAt",
        location_matches(F.coalesce("locations", F.array().cast("array<struct<name:string,latitude:double,longitude:double,address:string>>")), place).alias("matched"),
    )
    return matched.where(F.col("matched") > 0)


def most_named_place(events: DataFrame) -> str | None:
    """The location name most events' elements carry (ties to the smallest)."""
    counts = (
        events.select(F.explode("locations.name").alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .count()
    )
    row = counts.orderBy(F.col("count").desc(), F.col("name").asc()).first()
    return None if row is None else row["name"]


# ---- the same results in SQL (DuckDB) over disaster_events, with the page defaults:
# reporting instant 2024-03-08T00:00:00Z, type 'All', dates 2024-03-01 to
# 2024-03-08 compared as strings.

DEFAULT_FILTER_SQL = "publishedAt >= '2024-03-01' AND publishedAt <= '2024-03-08'"

FILTER_EVENTS_SQL = f"""
SELECT doc_id, disaster_type, publishedAt, url FROM disaster_events WHERE {DEFAULT_FILTER_SQL}
"""

RECENT_EVENTS_SQL = """
SELECT doc_id, publishedAt, disaster_type, title FROM disaster_events
WHERE publishedAt >= '2024-03-01T00:00:00'
"""

EVENT_TABLE_SQL = f"""
SELECT doc_id, title, disaster_type,
       coalesce(array_to_string(list_transform(locations, lambda l: l.name), ', '), '') AS places,
       publishedAt, source
FROM disaster_events WHERE {DEFAULT_FILTER_SQL}
"""

EVENT_DETAILS_SQL = f"""
SELECT doc_id, title, {capitalize_sql('disaster_type')} AS type_label, publishedAt, source,
       coalesce(array_to_string(list_transform(locations, lambda l: l.name), ', '), '') AS places,
       url, nullif(description, '') AS description, nullif(urlToImage, '') AS urlToImage
FROM disaster_events WHERE doc_id LIKE '%0'
"""

MAP_MARKERS_SQL = """
SELECT doc_id, CAST(pos - 1 AS BIGINT) AS position, l.latitude AS latitude, l.longitude AS longitude,
       CASE disaster_type WHEN 'earthquake' THEN 'red' WHEN 'flood' THEN 'blue'
            WHEN 'hurricane' THEN 'purple' WHEN 'tsunami' THEN 'darkblue'
            WHEN 'wildfire' THEN 'orange' WHEN 'tornado' THEN 'darkpurple'
            WHEN 'cyclone' THEN 'pink' WHEN 'landslide' THEN 'darkred'
            WHEN 'volcano' THEN 'darkred' WHEN 'drought' THEN 'beige' ELSE 'gray' END AS color,
       coalesce(l.name, '') || ' - ' || coalesce(disaster_type, '') AS tooltip,
       title, disaster_type, publishedAt, url
FROM (SELECT *, unnest(locations) AS l, unnest(generate_series(1, len(locations))) AS pos
      FROM disaster_events)
"""

TOTAL_EVENTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_events FROM disaster_events WHERE {DEFAULT_FILTER_SQL}
"""

AFFECTED_LOCATIONS_SQL = f"""
SELECT CAST(coalesce(sum(coalesce(len(locations), 0)), 0) AS BIGINT) AS affected_locations
FROM disaster_events WHERE {DEFAULT_FILTER_SQL}
"""

MOST_COMMON_TYPE_SQL = f"""
WITH c AS (SELECT coalesce(disaster_type, 'unknown') AS t, count(*) AS n, min(doc_id) AS first_doc
           FROM disaster_events WHERE {DEFAULT_FILTER_SQL} GROUP BY ALL),
     w AS (SELECT * FROM c ORDER BY n DESC, first_doc LIMIT 1)
SELECT {capitalize_sql('w.t')} AS type_label, CAST(w.n AS BIGINT) AS event_count
FROM (SELECT 1) AS one LEFT JOIN w ON true
"""

MOST_RECENT_TYPE_SQL = f"""
WITH w AS (SELECT doc_id, coalesce(disaster_type, 'unknown') AS t FROM disaster_events
           WHERE {DEFAULT_FILTER_SQL} ORDER BY publishedAt DESC NULLS LAST, doc_id LIMIT 1)
SELECT w.doc_id, {capitalize_sql('w.t')} AS type_label FROM (SELECT 1) AS one LEFT JOIN w ON true
"""

DASHBOARD_KPIS_SQL = f"""
SELECT t.total_events, a.affected_locations, c.type_label AS most_common, r.type_label AS most_recent
FROM ({TOTAL_EVENTS_SQL}) t, ({AFFECTED_LOCATIONS_SQL}) a, ({MOST_COMMON_TYPE_SQL}) c,
     ({MOST_RECENT_TYPE_SQL}) r
"""

ACTIVE_TICKER_SQL = """
WITH r AS (SELECT doc_id, upper(coalesce(disaster_type, 'unknown')) || ': ' || coalesce(title, '') AS label
           FROM disaster_events WHERE publishedAt >= '2024-03-01T00:00:00' ORDER BY doc_id LIMIT 10)
SELECT coalesce(string_agg(label, ' | ' ORDER BY doc_id), '') AS ticker,
       CAST(count(*) AS BIGINT) AS item_count FROM r
"""

FILTER_EVENTS_BY_LOCATION_SQL = f"""
WITH names AS (SELECT l.name AS name, count(*) AS n
               FROM (SELECT unnest(locations) AS l FROM disaster_events)
               WHERE l.name IS NOT NULL GROUP BY ALL),
     place AS (SELECT name FROM names ORDER BY n DESC, name LIMIT 1),
     m AS (SELECT e.doc_id, e.disaster_type, e.publishedAt,
                  count(*) FILTER (WHERE e.l.name = p.name OR {country_sql('e.l.name')} = p.name) AS matched
           FROM (SELECT doc_id, disaster_type, publishedAt, unnest(locations) AS l FROM disaster_events) e
           CROSS JOIN place p GROUP BY ALL)
SELECT doc_id, disaster_type, publishedAt, CAST(matched AS BIGINT) AS matched FROM m WHERE matched > 0
"""
