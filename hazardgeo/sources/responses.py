"""Landed keyword-search responses as tagged raw articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardgeo import schemas

from hazardgeo.sources.tables import broadcast_if_small, keyword_table

RAW_COLUMNS = [
    "source",
    "author",
    "title",
    "description",
    "url",
    "urlToImage",
    "publishedAt",
    "content",
]


def unpack_responses(responses: DataFrame, hazard_terms: DataFrame) -> DataFrame:
    """One row per article element of every successful response.

    Only status exactly 'ok' contributes; failed responses and null or empty
    article lists give nothing and stop nothing. Each row carries response_id,
    requested_at, the element's position from 0, disaster_type (the searched
    keyword), keyword_rank (null for an unlisted keyword) and the raw fields.
    """
    ok = responses.where(F.col("status") == F.lit("ok")).select(
        "response_id",
        "requested_at",
        F.col("keyword").alias("disaster_type"),
        F.posexplode("articles").alias("position", "element"),
    )
    ranks = broadcast_if_small(keyword_table(hazard_terms))
    return ok.join(ranks, "disaster_type", "left").select(
        "response_id",
        F.col("position").cast("long").alias("position"),
        "requested_at",
        "disaster_type",
        "keyword_rank",
        *[F.col(f"element.{c}").alias(c) for c in RAW_COLUMNS],
    )


# A tagged raw article as the collector dumps it: the element's position in its
# response, the searched keyword and the nested raw fields.
RAW_NEWS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("disaster_type", T.StringType()),
    ]
    + schemas.RAW_ARTICLE_FIELDS
)


def raw_news(responses: DataFrame) -> DataFrame:
    """Tagged raw articles of successful responses in the nested raw shape:
    one row per element, articles under two keywords or responses repeated."""
    ok = responses.where(F.col("status") == F.lit("ok")).select(
        "response_id",
        F.col("keyword").alias("disaster_type"),
        F.posexplode("articles").alias("position", "element"),
    )
    return ok.select(
        "response_id",
        F.col("position").cast("long").alias("position"),
        "disaster_type",
        *[F.col(f"element.{f.name}").alias(f.name) for f in schemas.RAW_ARTICLE_FIELDS],
    )


def response_error_report(responses: DataFrame) -> DataFrame:
    """Per searched keyword: responses, failures, articles returned, capped pages
    and distinct article URLs over successful responses."""
    ok = F.coalesce(F.col("status") == F.lit("ok"), F.lit(False))
    n_articles = F.when(F.col("articles").isNull(), 0).otherwise(F.size("articles"))
    per_response = responses.select(
        "keyword",
        ok.alias("_ok"),
        F.when(ok, n_articles).otherwise(0).alias("_n"),
        F.when(ok, F.transform("articles", lambda a: a["url"])).alias("_urls"),
    )
    urls = (
        per_response.where("_ok")
        .select("keyword", F.explode("_urls").alias("url"))
        .where(F.col("url").isNotNull())
        .groupBy("keyword")
        .agg(F.countDistinct("url").alias("distinct_urls"))
    )
    counts = per_response.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("_ok")).alias("failed"),
        F.sum("_n").cast("long").alias("articles"),
        F.count_if(F.col("_ok") & (F.col("_n") == 100)).alias("capped"),
    )
    return counts.join(urls, "keyword", "left").select(
        "keyword",
        F.col("responses").cast("long"),
        F.col("failed").cast("long"),
        F.col("articles").cast("long"),
        F.col("capped").cast("long"),
        F.coalesce("distinct_urls", F.lit(0)).cast("long").alias("distinct_urls"),
    )


# ---- the same results in SQL (DuckDB) over search_responses --------------------------

RESPONSE_ELEMENTS_SQL = """
SELECT response_id, CAST(pos - 1 AS BIGINT) AS position, requested_at, keyword AS disaster_type, e
FROM (SELECT response_id, requested_at, keyword, unnest(articles) AS e,
             unnest(generate_series(1, len(articles))) AS pos
      FROM search_responses WHERE status = 'ok')
"""

UNPACK_RESPONSES_SQL = f"""
SELECT r.response_id, r.position, r.disaster_type, h.keyword_rank, r.e.url AS url, r.e.title AS title,
       r.e.publishedAt AS publishedAt
FROM ({RESPONSE_ELEMENTS_SQL}) r LEFT JOIN hazard_terms h ON h.disaster_type = r.disaster_type
"""

EXPORT_RAW_NEWS_SQL = f"""
SELECT response_id, position, disaster_type, e.source AS source, e.author AS author, e.title AS title,
       e.description AS description, e.url AS url, e.urlToImage AS urlToImage,
       e.publishedAt AS publishedAt, e.content AS content
FROM ({RESPONSE_ELEMENTS_SQL})
"""

RESPONSE_ERROR_REPORT_SQL = """
WITH r AS (SELECT keyword, status = 'ok' AS ok, articles FROM search_responses),
     u AS (SELECT keyword, count(DISTINCT e.url) AS n
           FROM (SELECT keyword, unnest(articles) AS e FROM r WHERE ok) GROUP BY keyword)
SELECT r.keyword, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE NOT coalesce(ok, false)) AS BIGINT) AS failed,
       CAST(coalesce(sum(CASE WHEN ok THEN coalesce(len(articles), 0) ELSE 0 END), 0) AS BIGINT) AS articles,
       CAST(count(*) FILTER (WHERE ok AND len(articles) = 100) AS BIGINT) AS capped,
       CAST(coalesce(any_value(u.n), 0) AS BIGINT) AS distinct_urls
FROM r LEFT JOIN u ON u.keyword = r.keyword GROUP BY r.keyword
"""
