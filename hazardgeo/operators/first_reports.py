"""Which news sources are first: the earliest report of each stored event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgeo.functions.time import parse_published, published_ts_sql
from hazardgeo.operators.corpus_reports import canonical_url
from hazardgeo.operators.places import GEOCODE_LOCATIONS_SQL, extract_locations, geocode_locations, place_tasks
from hazardgeo.sources.corpus import tag_articles, tagged_articles_sql


def source_first_reports(events: DataFrame, articles: DataFrame, hazard_terms: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per news source with a report: how many stored events it published first.

    Reports are stored events and corpus articles with a source and a time of day. A stored
    event is told by all reports with its canonical URL, and by those of one of its places,
    its type and its day. Each URL and each place, type and day keeps only its earliest
    report, combined map-side, and an event takes the earliest of its keys: reports of one
    event are never paired with each other.
    """
    places = F.array_distinct(F.filter(F.col("locations.name"), lambda name: name.isNotNull()))
    stored = events.select(
        "doc_id", "source", "disaster_type", places.alias("places"), canonical_url(F.col("url")).alias("link"), "publishedAt"
    )
    corpus = articles.select(
        "article_id", F.col("source.name").alias("source"), canonical_url(F.col("url")).alias("link"), "publishedAt"
    ).dropDuplicates(["article_id"])

    def timed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("at", parse_published(F.col("publishedAt"))).withColumn("day", F.to_date("at"))

    def reports(rows: DataFrame) -> DataFrame:
        # A bare date has no time of day, so nobody can be first with it.
        return timed(rows).where("source is not null and at is not null and length(publishedAt) > 10").withColumn("report", F.struct("at", "source"))

    told = reports(corpus)
    named = geocode_locations(extract_locations(articles, gazetteer, tasks=place_tasks(articles)), gazetteer).select("article_id", F.col("name").alias("place"))
    types = tag_articles(articles.select("article_id", "title", "description", "content"), hazard_terms).select("article_id", "disaster_type")
    event_reports = reports(stored)
    by_place = told.join(types, "article_id").join(named, "article_id").select("place", "disaster_type", "day", "report").unionByName(
        event_reports.select(F.explode("places").alias("place"), "disaster_type", "day", "report")
    )
    by_link = told.select("link", "report").unionByName(event_reports.select("link", "report"))
    first_of_place = by_place.groupBy("place", "disaster_type", "day").agg(F.min("report").alias("report"))
    first_of_link = by_link.where("link is not null").groupBy("link").agg(F.min("report").alias("report"))

    days = timed(stored).select("doc_id", "disaster_type", "day", F.explode("places").alias("place"))
    candidates = days.join(first_of_place, ["place", "disaster_type", "day"]).select("doc_id", "report").unionByName(
        stored.join(first_of_link, "link").select("doc_id", "report")
    )
    credited = candidates.groupBy("doc_id").agg(F.min("report").alias("report"))
    counts = credited.groupBy(F.col("report.source").alias("source")).agg(F.count(F.lit(1)).alias("first_count"))
    sources = told.select("source").unionByName(event_reports.select("source")).distinct()
    return sources.join(counts, "source", "left").select("source", F.coalesce("first_count", F.lit(0)).cast("long").alias("first_count"))


# ---- the same result in SQL (DuckDB): every event is compared with its group's reports ----

LINK_SQL = "regexp_replace(regexp_replace(url, '[?#].*$', ''), '/+$', '')"

SOURCE_FIRST_REPORTS_SQL = f"""
WITH a AS (SELECT DISTINCT article_id, source.name AS source, {LINK_SQL} AS link, publishedAt FROM articles),
     e AS (SELECT *, {LINK_SQL} AS link, {published_ts_sql('publishedAt')} AS ts FROM disaster_events),
     k AS (SELECT DISTINCT doc_id, CAST(ts AS DATE) AS day, disaster_type AS type, unnest(list_transform(locations, lambda l: l.name)) AS place FROM e),
     r AS (SELECT 'a' || article_id AS id, source, link, {published_ts_sql('publishedAt')} AS ts, publishedAt FROM a
           UNION ALL SELECT 'e' || doc_id, source, link, ts, publishedAt FROM e),
     ok AS (SELECT * FROM r WHERE source IS NOT NULL AND ts IS NOT NULL AND length(publishedAt) > 10),
     tags AS ({tagged_articles_sql("true")}),
     rk AS (SELECT DISTINCT 'a' || t.article_id AS id, t.disaster_type AS type, g.name AS place
            FROM tags t JOIN ({GEOCODE_LOCATIONS_SQL}) g ON g.article_id = t.article_id
            UNION ALL SELECT 'e' || doc_id, type, place FROM k),
     grp AS (SELECT e.doc_id, ok.ts, ok.source FROM e JOIN ok ON ok.link = e.link
             UNION ALL
             SELECT k.doc_id, ok.ts, ok.source FROM k JOIN rk ON rk.place = k.place AND rk.type = k.type
             JOIN ok ON ok.id = rk.id AND CAST(ok.ts AS DATE) = k.day),
     won AS (SELECT source FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY ts, source) AS rn FROM grp) WHERE rn = 1)
SELECT s.source, (SELECT count(*) FROM won WHERE won.source = s.source) AS first_count
FROM (SELECT DISTINCT source FROM ok) s
"""
