"""Incidents: news events of one hazard at one place that follow each other closely."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.functions.time import parse_published, published_ts_sql


def place_reports(events: DataFrame) -> DataFrame:
    """``place, disaster_type, published_ts, source, doc_id``: one row per event and
    distinct place it names, for events with a type and a time that parses."""
    names = F.array_distinct(F.filter(F.col("locations.name"), lambda name: name.isNotNull()))
    return events.select(
        F.explode(names).alias("place"), "disaster_type",
        parse_published(F.col("publishedAt")).alias("published_ts"), "source", "doc_id",
    ).where("disaster_type is not null and published_ts is not null")


def begins(start: Column, last_end: Column, pause: timedelta) -> Column:
    """1 where more than ``pause`` lies between the last end and a start, or nothing came before."""
    waited = F.unix_micros(start) - F.unix_micros(last_end)
    return (last_end.isNull() | (waited > pause // timedelta(microseconds=1))).cast("int")


def disaster_incidents(events: DataFrame, pause: timedelta = timedelta(hours=48)) -> DataFrame:
    """Each place's and type's events, split where more than ``pause`` passes without one.

    A place can hold a third of all events, so it isn't walked through in one task. Events
    of one instant and source are first combined, map-side; then each week is split by
    itself, and only the few pieces of all weeks are put in one order and joined where
    they are close enough.
    """
    keys = ["place", "disaster_type"]
    reports = place_reports(events).groupBy(*keys, "published_ts", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")
    )
    in_week = Window.partitionBy(*keys, "week").orderBy("published_ts")
    pieces = (
        reports.withColumn("week", F.date_trunc("week", "published_ts"))
        .withColumn("begins", begins(F.col("published_ts"), F.lag("published_ts").over(in_week), pause))
        .withColumn("piece", F.sum("begins").over(in_week))
        .drop("begins")
    )
    spans = pieces.groupBy(*keys, "week", "piece").agg(
        F.min("published_ts").alias("start"), F.max("published_ts").alias("end")
    )
    in_time = Window.partitionBy(*keys).orderBy("start")
    incidents = spans.withColumn("begins", begins(F.col("start"), F.lag("end").over(in_time), pause)).select(
        *keys, "week", "piece", F.sum("begins").over(in_time).alias("incident")
    )
    return (
        pieces.join(incidents, [*keys, "week", "piece"])
        .groupBy(*keys, "incident")
        .agg(
            F.min("published_ts").alias("started_at"),
            F.max("published_ts").alias("ended_at"),
            F.sum("n").cast("long").alias("event_count"),
            F.countDistinct("source").cast("long").alias("source_count"),
            F.min_by("doc_id", F.struct("published_ts", "doc_id")).alias("first_doc_id"),
        )
        .drop("incident")
    )


# ---- the same result in SQL (DuckDB), over the table disaster_events ------------------

DISASTER_INCIDENTS_SQL = f"""
WITH e AS (SELECT doc_id, source, disaster_type, {published_ts_sql('publishedAt')} AS ts, locations
           FROM disaster_events WHERE disaster_type IS NOT NULL),
     p AS (SELECT DISTINCT doc_id, source, disaster_type, ts, unnest(list_transform(locations, lambda l: l.name)) AS place
           FROM e WHERE ts IS NOT NULL),
     g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 48 HOUR THEN 0 ELSE 1 END AS fresh
           FROM p WHERE place IS NOT NULL WINDOW w AS (PARTITION BY place, disaster_type ORDER BY ts)),
     i AS (SELECT *, sum(fresh) OVER (PARTITION BY place, disaster_type ORDER BY ts) AS incident FROM g)
SELECT place, disaster_type, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_count,
       count(DISTINCT source) AS source_count, arg_min(doc_id, {{'t': ts, 'd': doc_id}}) AS first_doc_id
FROM i GROUP BY place, disaster_type, incident
"""
