"""Situation reports: what happened in each country in a chosen period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgeo.functions.text import country_of, country_sql
from hazardgeo.functions.time import parse_published, published_ts_sql


def located_country(location: Column) -> Column:
    """The country in a location's address, or in its name if it has no address; null if empty."""
    address = F.nullif(location["address"], F.lit(""))
    return F.nullif(country_of(F.coalesce(address, location["name"])), F.lit(""))


def country_situation_report(events: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """One row per country with an event published from ``from_date`` to ``to_date``.

    Both days count in full, in UTC. ``previous_count`` is for equally many days just
    before. An event counts once for each country it names. Events are first counted by
    country and type, so a country with most of the events is small before it is grouped.
    """
    earliest = from_date - (to_date - from_date) - timedelta(days=1)
    day = F.to_date("published_ts")
    places = (
        events.select("doc_id", "title", "disaster_type", parse_published(F.col("publishedAt")).alias("published_ts"), "locations")
        .where(day.between(F.lit(earliest), F.lit(to_date)))
        .withColumn("now", day >= F.lit(from_date))
    )
    countries = F.array_distinct(F.transform("locations", located_country))
    per_event = places.withColumn("country", F.explode(countries)).where("country is not null")
    latest = F.struct((-F.unix_micros("published_ts")).alias("before"), "doc_id", "title")
    per_type = per_event.groupBy("country", "disaster_type").agg(
        F.count_if("now").alias("n"), F.count_if(~F.col("now")).alias("n_before"), F.min(F.when(F.col("now"), latest)).alias("latest")
    )
    frequent = F.when(F.col("disaster_type").isNotNull() & (F.col("n") > 0), F.struct((-F.col("n")).alias("less"), "disaster_type"))
    report = per_type.groupBy("country").agg(
        F.sum("n").alias("event_count"), F.sum("n_before").alias("previous_count"), F.min(frequent).alias("main"), F.min("latest").alias("latest")
    )
    named = places.where("now").select(F.explode("locations").alias("location"))
    place_counts = (
        named.select(located_country(F.col("location")).alias("country"), F.col("location.name").alias("name"))
        .distinct().groupBy("country").agg(F.count("name").alias("place_count"))
    )
    return report.where("event_count > 0").join(place_counts, "country").select(
        "country", F.col("event_count").cast("long"), F.col("previous_count").cast("long"), F.col("main.disaster_type").alias("main_type"),
        F.col("place_count").cast("long"), F.col("latest.doc_id").alias("latest_doc_id"), F.col("latest.title").alias("latest_title"),
    )


# ---- the same result in SQL (DuckDB), for March 2024 -----------------------------------

COUNTRY_SITUATION_REPORT_SQL = f"""
WITH e AS (SELECT *, {published_ts_sql('publishedAt')} AS ts FROM disaster_events),
     l AS (SELECT doc_id, title, disaster_type, ts, CAST(ts AS DATE) >= DATE '2024-03-01' AS now, unnest(locations) AS l
           FROM e WHERE CAST(ts AS DATE) BETWEEN DATE '2024-01-30' AND DATE '2024-03-31'),
     t AS (SELECT *, CASE WHEN l.address IS NULL OR l.address = '' THEN l.name ELSE l.address END AS spot FROM l),
     c AS (SELECT *, {country_sql('spot')} AS country FROM t),
     k AS (SELECT country, disaster_type, count(DISTINCT doc_id) AS n FROM c
           WHERE now AND disaster_type IS NOT NULL GROUP BY ALL)
SELECT c.country, count(DISTINCT doc_id) FILTER (WHERE now) AS event_count,
       count(DISTINCT doc_id) FILTER (WHERE NOT now) AS previous_count,
       (SELECT disaster_type FROM k WHERE k.country = c.country ORDER BY n DESC, disaster_type LIMIT 1) AS main_type,
       count(DISTINCT l.name) FILTER (WHERE now) AS place_count,
       arg_min(doc_id, {{'t': -epoch_us(ts), 'd': doc_id}}) FILTER (WHERE now) AS latest_doc_id,
       arg_min({{'title': title}}, {{'t': -epoch_us(ts), 'd': doc_id}}) FILTER (WHERE now).title AS latest_title
FROM c WHERE country <> '' GROUP BY c.country HAVING count(*) FILTER (WHERE now) > 0
"""
