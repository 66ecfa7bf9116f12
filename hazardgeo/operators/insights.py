"""Insight reports over the stored events.

``event_facts`` derives one insight row per event once (parsed UTC date parts,
countries, location count); every report is a partial-plus-final aggregation
over it, so only small results leave the executors. Callers producing several
reports should persist the facts first (see ``plans.reports``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.functions.display import location_count
from hazardgeo.functions.text import country_of, country_sql
from hazardgeo.functions.time import as_utc, date_parts, parse_published, published_ts_sql, utc_literal

# The seven weekdays, Monday first, as (day_index, weekday).
WEEKDAYS = [
    (1, "Monday"),
    (2, "Tuesday"),
    (3, "Wednesday"),
    (4, "Thursday"),
    (5, "Friday"),
    (6, "Saturday"),
    (7, "Sunday"),
]



def event_countries_array(locations) -> F.Column:
    """Distinct, sorted countries of a locations array (nulls dropped)."""
    countries = F.transform(locations, lambda loc: country_of(loc["name"]))
    return F.sort_array(F.array_distinct(F.filter(countries, lambda c: c.isNotNull())))


def event_facts(events: DataFrame) -> DataFrame:
    """One insight row per event whose publication text parses.

    published_ts is the UTC instant (a bare date is midnight UTC); year, month,
    month_year and weekday come from it. countries are the distinct texts after
    the last ', ' of each location name, sorted.
    """
    ts = parse_published(F.col("publishedAt"))
    parts = date_parts(F.col("published_ts"))
    return (
        events.select(
            "doc_id",
            "disaster_type",
            "source",
            ts.alias("published_ts"),
            event_countries_array(F.col("locations")).alias("countries"),
            location_count(F.col("locations")).alias("location_count"),
        )
        .where(F.col("published_ts").isNotNull())
        .select(
            "doc_id",
            "disaster_type",
            "source",
            "published_ts",
            parts["year"].alias("year"),
            parts["month"].alias("month"),
            parts["month_year"].alias("month_year"),
            parts["weekday"].alias("weekday"),
            "countries",
            "location_count",
        )
    )


def event_countries(facts: DataFrame) -> DataFrame:
    """One row per event and distinct country, with the event's type, month and
    publication instant.

    Countries are distinct per event and doc_id is the store's key, so counting
    rows of this table counts distinct events.
    """
    return facts.select(
        "doc_id",
        F.explode("countries").alias("country"),
        "disaster_type",
        "month_year",
        "published_ts",
    )


def type_distribution(facts: DataFrame) -> DataFrame:
    """Events per non-null disaster type."""
    return (
        facts.where(F.col("disaster_type").isNotNull())
        .groupBy("disaster_type")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )


def ranked_top(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` largest counts, ties by key in binary order, with rank 1..k.

    The limit is a distributed top-k (per-partition, then merged); the rank is
    numbered over the at most ``k`` remaining rows.
    """
    top = counts.orderBy(F.col("event_count").desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col("event_count").desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(order).cast("long").alias("rank"), key, "event_count"
    )


def top_sources(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sources with the most events; null sources left out."""
    counts = (
        facts.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )
    return ranked_top(counts, "source", k)


def zero_filled_grid(counts: DataFrame) -> DataFrame:
    """A (month_year, disaster_type, event_count) table completed to the full
    grid of the months and types it holds, missing cells as 0.

    Each month keeps its counts as a map and looks up every type in it, so types
    may have any name, and a month without rows gets no row.
    """
    cells = counts.groupBy("month_year", "disaster_type").agg(F.sum("event_count").alias("event_count"))
    months = cells.groupBy("month_year").agg(
        F.map_from_entries(F.collect_list(F.struct("disaster_type", "event_count"))).alias("by_type")
    )
    types = counts.select(F.collect_set("disaster_type")).scalar()
    grid = months.withColumn("types", types).select("month_year", "by_type", F.explode("types").alias("disaster_type"))
    count = F.coalesce(F.try_element_at("by_type", F.col("disaster_type")), F.lit(0))
    return grid.select("month_year", "disaster_type", count.cast("long").alias("event_count"))


def monthly_trends(facts: DataFrame) -> DataFrame:
    """Month by type counts over the months and types that occur, zero-filled."""
    counts = (
        facts.where(F.col("disaster_type").isNotNull())
        .groupBy("month_year", "disaster_type")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )
    return zero_filled_grid(counts)


def weekdays_from_counts(spark, counts: DataFrame) -> DataFrame:
    """Seven rows, Monday first, from (weekday, event_count); a weekday
    without events has a null count."""
    days = spark.createDataFrame(WEEKDAYS, "day_index int, weekday string")
    return F.broadcast(days).join(counts, "weekday", "left").select(
        "day_index", "weekday", F.col("event_count").cast("long").alias("event_count")
    )


def weekday_distribution(facts: DataFrame) -> DataFrame:
    """Seven rows, Monday first; a weekday without events has a null count."""
    counts = facts.groupBy("weekday").agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    return weekdays_from_counts(facts.sparkSession, counts)


def top_countries(countries: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` countries named by the most events (each event once per country)."""
    counts = countries.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("event_count")
    )
    return ranked_top(counts, "country", k)


def top_country_events(countries: DataFrame, k: int = 5) -> DataFrame:
    """Event and country pairs whose country is among the ``k`` top countries."""
    top = top_countries(countries, k).select("country")
    return countries.join(F.broadcast(top), "country", "left_semi").select(
        "doc_id", "country", "disaster_type"
    )


def country_type_breakdown(countries: DataFrame, k: int = 5) -> DataFrame:
    """Events per country and type for the ``k`` top countries, no zero rows."""
    return (
        top_country_events(countries, k)
        .where(F.col("disaster_type").isNotNull())
        .groupBy("country", "disaster_type")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )


def country_monthly_trends(countries: DataFrame) -> DataFrame:
    """Events per country and month, no zero rows."""
    return countries.groupBy("country", "month_year").agg(
        F.count(F.lit(1)).cast("long").alias("event_count")
    )


def source_type_matrix(facts: DataFrame) -> DataFrame:
    """Events per news source and type, both non-null."""
    return (
        facts.where(F.col("source").isNotNull() & F.col("disaster_type").isNotNull())
        .groupBy("source", "disaster_type")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )


def daily_event_counts(facts: DataFrame) -> DataFrame:
    """Events per UTC day and type, with a running total per type.

    The running window runs over the already aggregated (day, type) rows.
    """
    daily = (
        facts.where(F.col("disaster_type").isNotNull())
        .groupBy(F.to_date("published_ts").alias("day"), "disaster_type")
        .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    )
    running = Window.partitionBy("disaster_type").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_count", F.sum("event_count").over(running).cast("long"))


def events_by_place(events: DataFrame) -> DataFrame:
    """Per location name: events naming it, mentions, mean stored coordinates."""
    mentions = events.select("doc_id", F.explode("locations").alias("loc")).where(
        F.col("loc.name").isNotNull()
    )
    return mentions.groupBy(F.col("loc.name").alias("name")).agg(
        F.countDistinct("doc_id").cast("long").alias("event_count"),
        F.count(F.lit(1)).cast("long").alias("mention_count"),
        F.avg("loc.latitude").alias("mean_latitude"),
        F.avg("loc.longitude").alias("mean_longitude"),
    )


def stored_duplicate_urls(events: DataFrame) -> DataFrame:
    """URLs the store holds more than once (null URLs as one group)."""
    return (
        events.groupBy("url")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .where(F.col("copies") >= 2)
    )


def approx_distinct_places(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per type (null as a group): estimated distinct location names and exact
    event count, in one pass over the exploded locations."""
    exploded = events.select(
        "disaster_type", F.posexplode_outer("locations").alias("pos", "loc")
    )
    return exploded.groupBy("disaster_type").agg(
        F.approx_count_distinct("loc.name", rsd).cast("double").alias("distinct_places"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).cast("long").alias("event_count"),
    )


def event_heatmap_cells(events: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Events per map grid cell and type, for a heat layer.

    A location falls in the cell whose south-west corner is its latitude and
    longitude rounded down to a multiple of ``cell_degrees``; locations without
    both coordinates are left out. event_count counts an event once per cell
    however many of its locations fall there; mention_count counts locations.
    Both steps aggregate map-side, so a cell holding a large share of all
    locations is reduced before the shuffle.
    """
    size = float(cell_degrees)
    points = events.select(
        "doc_id", "disaster_type", F.explode("locations").alias("loc")
    ).where(F.col("loc.latitude").isNotNull() & F.col("loc.longitude").isNotNull())
    cells = points.select(
        "doc_id",
        "disaster_type",
        (F.floor(F.col("loc.latitude") / size) * size).alias("cell_lat"),
        (F.floor(F.col("loc.longitude") / size) * size).alias("cell_lon"),
    )
    per_event = cells.groupBy("cell_lat", "cell_lon", "disaster_type", "doc_id").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    return per_event.groupBy("cell_lat", "cell_lon", "disaster_type").agg(
        F.count(F.lit(1)).cast("long").alias("event_count"),
        F.sum("mentions").cast("long").alias("mention_count"),
    )


def emerging_hotspots(
    countries: DataFrame,
    as_of,
    recent_days: int = 7,
    baseline_weeks: int = 4,
    min_events: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Countries whose events of the last ``recent_days`` outrun their rate of
    the ``baseline_weeks`` weeks before.

    ``countries`` holds event_countries rows with published_ts. recent_count
    counts events published in [as_of - recent_days, as_of); baseline_count
    those in the ``baseline_weeks`` * 7 days before that. baseline_rate is the
    baseline per ``recent_days``. emerging is true when recent_count is at
    least ``min_events`` and at least ``factor`` times the baseline rate. One
    row per country with a recent event.
    """
    end = as_utc(as_of)
    recent_start = end - timedelta(days=recent_days)
    base_start = recent_start - timedelta(days=7 * baseline_weeks)
    ts = F.col("published_ts")
    is_recent = (ts >= utc_literal(recent_start)) & (ts < utc_literal(end))
    is_base = (ts >= utc_literal(base_start)) & (ts < utc_literal(recent_start))
    counts = countries.where(ts >= utc_literal(base_start)).groupBy("country").agg(
        F.count_if(is_recent).cast("long").alias("recent_count"),
        F.count_if(is_base).cast("long").alias("baseline_count"),
    )
    rate = F.col("baseline_count") * F.lit(recent_days / (7.0 * baseline_weeks))
    return counts.where(F.col("recent_count") > 0).select(
        "country",
        "recent_count",
        "baseline_count",
        rate.alias("baseline_rate"),
        ((F.col("recent_count") >= min_events) & (F.col("recent_count") >= rate * factor)).alias("emerging"),
    )


# ---- the same results in SQL (DuckDB), each over the table disaster_events -----------

EVENT_FACTS_SQL = f"""
SELECT doc_id, disaster_type, source, published_ts,
       CAST(year(published_ts) AS INTEGER) AS year,
       CAST(month(published_ts) AS INTEGER) AS month,
       strftime(published_ts, '%Y-%m') AS month_year,
       dayname(published_ts) AS weekday,
       list_sort(list_distinct(list_transform(locations, lambda l: {country_sql('l.name')}))) AS countries,
       CAST(coalesce(len(locations), 0) AS BIGINT) AS location_count
FROM (SELECT *, {published_ts_sql('publishedAt')} AS published_ts FROM disaster_events)
WHERE published_ts IS NOT NULL
"""

EVENT_COUNTRIES_SQL = f"""
SELECT doc_id, country, disaster_type
FROM (SELECT doc_id, disaster_type, unnest(countries) AS country FROM ({EVENT_FACTS_SQL}))
"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT disaster_type, CAST(count(*) AS BIGINT) AS event_count
FROM ({EVENT_FACTS_SQL}) WHERE disaster_type IS NOT NULL GROUP BY disaster_type
"""

TOP_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, source) AS BIGINT) AS rank, source, event_count
FROM (SELECT source, CAST(count(*) AS BIGINT) AS event_count FROM ({EVENT_FACTS_SQL})
      WHERE source IS NOT NULL GROUP BY source)
ORDER BY event_count DESC, source LIMIT 10
"""

MONTHLY_TRENDS_SQL = f"""
WITH f AS (SELECT * FROM ({EVENT_FACTS_SQL}) WHERE disaster_type IS NOT NULL),
     m AS (SELECT DISTINCT month_year FROM f),
     t AS (SELECT DISTINCT disaster_type FROM f),
     c AS (SELECT month_year, disaster_type, count(*) AS n FROM f GROUP BY ALL)
SELECT m.month_year, t.disaster_type, CAST(coalesce(c.n, 0) AS BIGINT) AS event_count
FROM m CROSS JOIN t LEFT JOIN c ON c.month_year = m.month_year AND c.disaster_type = t.disaster_type
"""

WEEKDAY_DISTRIBUTION_SQL = f"""
WITH d(day_index, weekday) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'),
       (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
     c AS (SELECT weekday, count(*) AS n FROM ({EVENT_FACTS_SQL}) GROUP BY weekday)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.weekday, CAST(c.n AS BIGINT) AS event_count
FROM d LEFT JOIN c ON c.weekday = d.weekday
"""

COUNTRY_COUNTS_SQL = f"""
SELECT country, CAST(count(DISTINCT doc_id) AS BIGINT) AS event_count
FROM ({EVENT_COUNTRIES_SQL}) GROUP BY country
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, country) AS BIGINT) AS rank, country, event_count
FROM ({COUNTRY_COUNTS_SQL}) ORDER BY event_count DESC, country LIMIT 15
"""

TOP_COUNTRY_EVENTS_SQL = f"""
SELECT doc_id, country, disaster_type FROM ({EVENT_COUNTRIES_SQL})
WHERE country IN (SELECT country FROM ({COUNTRY_COUNTS_SQL}) ORDER BY event_count DESC, country LIMIT 5)
"""

COUNTRY_TYPE_BREAKDOWN_SQL = f"""
SELECT country, disaster_type, CAST(count(*) AS BIGINT) AS event_count
FROM ({TOP_COUNTRY_EVENTS_SQL}) WHERE disaster_type IS NOT NULL GROUP BY country, disaster_type
"""

COUNTRY_MONTHLY_TRENDS_SQL = f"""
SELECT c.country, f.month_year, CAST(count(DISTINCT c.doc_id) AS BIGINT) AS event_count
FROM ({EVENT_COUNTRIES_SQL}) c JOIN ({EVENT_FACTS_SQL}) f ON f.doc_id = c.doc_id
GROUP BY c.country, f.month_year
"""

SOURCE_TYPE_MATRIX_SQL = f"""
SELECT source, disaster_type, CAST(count(*) AS BIGINT) AS event_count
FROM ({EVENT_FACTS_SQL}) WHERE source IS NOT NULL AND disaster_type IS NOT NULL
GROUP BY source, disaster_type
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT day, disaster_type, event_count,
       CAST(sum(event_count) OVER (PARTITION BY disaster_type ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
FROM (SELECT CAST(published_ts AS DATE) AS day, disaster_type, CAST(count(*) AS BIGINT) AS event_count
      FROM ({EVENT_FACTS_SQL}) WHERE disaster_type IS NOT NULL GROUP BY ALL)
"""

EVENTS_BY_PLACE_SQL = """
SELECT l.name AS name, CAST(count(DISTINCT doc_id) AS BIGINT) AS event_count,
       CAST(count(*) AS BIGINT) AS mention_count,
       avg(l.latitude) AS mean_latitude, avg(l.longitude) AS mean_longitude
FROM (SELECT doc_id, unnest(locations) AS l FROM disaster_events)
WHERE l.name IS NOT NULL GROUP BY l.name
"""

STORED_DUPLICATE_URLS_SQL = """
SELECT url, CAST(count(*) AS BIGINT) AS copies, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM disaster_events GROUP BY url HAVING count(*) >= 2
"""

EVENT_HEATMAP_CELLS_SQL = """
SELECT cell_lat, cell_lon, disaster_type, CAST(count(*) AS BIGINT) AS event_count,
       CAST(sum(m) AS BIGINT) AS mention_count
FROM (SELECT floor(l.latitude / 1.0) * 1.0 AS cell_lat, floor(l.longitude / 1.0) * 1.0 AS cell_lon,
             disaster_type, doc_id, count(*) AS m
      FROM (SELECT doc_id, disaster_type, unnest(locations) AS l FROM disaster_events)
      WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
      GROUP BY ALL)
GROUP BY cell_lat, cell_lon, disaster_type
"""

EMERGING_HOTSPOTS_SQL = f"""
WITH c AS (SELECT e.country, f.published_ts AS ts
           FROM ({EVENT_COUNTRIES_SQL}) e JOIN ({EVENT_FACTS_SQL}) f ON f.doc_id = e.doc_id),
     n AS (SELECT country,
                  CAST(count(*) FILTER (WHERE ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-03-08')
                       AS BIGINT) AS recent_count,
                  CAST(count(*) FILTER (WHERE ts >= TIMESTAMP '2024-02-02' AND ts < TIMESTAMP '2024-03-01')
                       AS BIGINT) AS baseline_count
           FROM c GROUP BY country)
SELECT country, recent_count, baseline_count, CAST(baseline_count AS DOUBLE) * 0.25 AS baseline_rate,
       recent_count >= 3 AND recent_count >= CAST(baseline_count AS DOUBLE) * 0.25 * 2.0 AS emerging
FROM n WHERE recent_count > 0
"""
