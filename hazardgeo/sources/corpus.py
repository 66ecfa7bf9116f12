"""Keyword search over the news corpus.

The news service's keyword search is restated as a scan of a corpus table: an
article matches a keyword when the keyword equals one of its tokens, ignoring
case, in title, description or content. The date and language conditions are
applied as scan predicates so Parquet can skip row groups.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.functions.text import lower_tokens, tokens_sql
from hazardgeo.functions.time import as_utc, parse_published, published_ts_sql, utc_literal
from hazardgeo.sources.responses import RESPONSE_ELEMENTS_SQL
from hazardgeo.sources.tables import bounded_rows, broadcast_if_small, keyword_table

# Keyword tables up to this size are inlined into the tagging expression;
# larger ones are joined against the exploded tokens instead.
INLINE_KEYWORDS = 1_000


def article_tokens(df: DataFrame) -> Column:
    """Lower-cased tokens of title, description and content (repeats kept)."""
    return lower_tokens(F.concat_ws("\n", "title", "description", "content"))


def inline_keywords(hazard_terms: DataFrame) -> list | None:
    """The keyword rows sorted by rank when the list is small enough to inline."""
    rows = bounded_rows(keyword_table(hazard_terms), INLINE_KEYWORDS)
    return None if rows is None else sorted(rows, key=lambda r: r["keyword_rank"])


def found_keywords(toks: Column, rows: list) -> Column:
    """The distinct lower-cased keywords of ``rows`` among ``toks`` (a
    hash-based array intersection)."""
    return F.array_intersect(
        F.array(*[F.lit(w) for w in sorted({r["disaster_type"].lower() for r in rows})]), toks
    )


def may_mention(rows: list) -> Column:
    """Whether a text holds a keyword of ``rows``, perhaps inside a longer word: a quick test that
    passes every article that mentions one. Always true if a keyword has other than ASCII letters,
    as their lower case can depend on the letters around them."""
    words = sorted({r["disaster_type"].lower() for r in rows})
    if not all(word.isascii() for word in words):
        return F.lit(True)
    return F.lower(F.concat_ws("\n", "title", "description", "content")).rlike("|".join(map(re.escape, words)))


def mentioning(articles: DataFrame, hazard_terms: DataFrame) -> DataFrame:
    """The articles that may mention a keyword, each one that ``tag_articles`` tags among them."""
    rows = inline_keywords(hazard_terms)
    return articles if rows is None else articles.where(may_mention(rows))


def tag_articles(articles: DataFrame, hazard_terms: DataFrame) -> DataFrame:
    """One row per distinct article and keyword it mentions, with keyword_rank and type.

    Articles that mention no keyword give no row; an article mentioning two
    keywords gives two rows. A bounded keyword list is inlined: each article
    keeps the lower-cased keywords its token set holds (a hash-based array
    intersection), and only those are exploded and joined to the broadcast
    keyword table. A larger list is joined against the exploded tokens.

    Exact copies share an article_id and are dropped by an aggregation that
    combines them map-side. With an inlined list only articles that mention a
    keyword get that far, so the rest of a corpus is never shuffled.
    """
    keywords = keyword_table(hazard_terms)
    lookup = keywords.select(
        "keyword_rank", "disaster_type", F.lower("disaster_type").alias("_token")
    )
    rows = bounded_rows(keywords, INLINE_KEYWORDS)
    toks = article_tokens(articles)
    if rows is not None:
        if not rows:
            return articles.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                          (("keyword_rank", "bigint"), ("disaster_type", "string"))]).where("false")
        # A condition on the found keywords would cut every text into tokens a second time.
        mentioning = articles.where(may_mention(rows)).withColumn("_found", found_keywords(toks, rows))
        exploded = mentioning.dropDuplicates(["article_id"]).withColumn("_token", F.explode("_found"))
        return exploded.join(F.broadcast(lookup), "_token").drop("_token", "_found")
    exploded = articles.dropDuplicates(["article_id"]).withColumn("_token", F.explode(F.array_distinct(toks)))
    return exploded.join(broadcast_if_small(lookup), "_token").drop("_token")


def window_prefilter(published: Column, first_day: datetime, last_day: datetime) -> Column:
    """A string-range superset of a UTC publication-date window.

    Parseable texts start with their local date, which an offset moves by at
    most one day, so this range keeps every candidate and can be pushed to the
    Parquet scan.
    """
    low = (first_day - timedelta(days=1)).strftime("%Y-%m-%d")
    high = (last_day + timedelta(days=2)).strftime("%Y-%m-%d")
    return (published >= F.lit(low)) & (published < F.lit(high))


def search_articles(
    articles: DataFrame,
    hazard_terms: DataFrame,
    as_of: datetime | None,
    days_back: int | None = 7,
    language: str | None = "en",
    collected_bound: bool = True,
) -> DataFrame:
    """Tagged candidate articles of one search run.

    An article qualifies when it landed by ``as_of`` (``collected_bound``), has
    the given language, and its publication instant falls on a UTC date from
    date(as_of) minus ``days_back`` to date(as_of), both included.
    ``days_back=None`` drops the date window. Rows keep every corpus column and
    gain published_ts, keyword_rank and disaster_type.

    Dropping copies (see ``tag_articles``) leaves the rows hash-partitioned by
    article_id: place matching, nesting and the join of places back to
    articles then need no further shuffle.
    """
    df = articles
    if language is not None:
        df = df.where(F.col("language") == F.lit(language))
    if as_of is not None and collected_bound:
        df = df.where(F.col("collected_at") <= utc_literal(as_of))
    df = df.withColumn("published_ts", parse_published(F.col("publishedAt")))
    if days_back is not None:
        last = as_utc(as_of)
        first = last - timedelta(days=days_back)
        day = F.to_date(F.col("published_ts"))
        df = df.where(window_prefilter(F.col("publishedAt"), first, last)).where(
            day.between(F.lit(first.date()), F.lit(last.date()))
        )
    return tag_articles(df, hazard_terms)


def distinct_tagged(tagged: DataFrame) -> DataFrame:
    """One row per (article_id, disaster_type); exact copies count once."""
    return tagged.dropDuplicates(["article_id", "disaster_type"])


def latest_per_keyword(tagged: DataFrame, limit: int | None = 100) -> DataFrame:
    """Keep the ``limit`` newest distinct articles per keyword, with their rank.

    Newest means the latest publication instant; ties go to the smaller
    article_id. A dense rank makes exact copies share a rank, so they take one
    slot; Spark applies the limit per partition before the shuffle
    (WindowGroupLimit), so a keyword holding most rows costs no more than others.
    ``limit=None`` keeps everything and skips the window.
    """
    if limit is None:
        return distinct_tagged(tagged)
    order = Window.partitionBy("disaster_type").orderBy(
        F.col("published_ts").desc_nulls_last(), F.col("article_id").asc()
    )
    ranked = tagged.withColumn("rank", F.dense_rank().over(order)).where(
        F.col("rank") <= limit
    )
    return ranked.dropDuplicates(["disaster_type", "article_id"]).withColumn(
        "rank", F.col("rank").cast("long")
    )


# ---- the same results in SQL (DuckDB): a search at 2024-03-08T00:00:00Z ---------------


def tagged_articles_sql(window: str) -> str:
    """Distinct articles (any columns kept) passing ``window`` and tagged with
    every keyword they mention, with pts = the parsed UTC instant."""
    return f"""
WITH d AS (SELECT DISTINCT * FROM articles),
     c AS (SELECT *, {published_ts_sql('publishedAt')} AS pts FROM d),
     w AS (SELECT * FROM c WHERE {window}),
     t AS (SELECT *, list_transform(list_concat({tokens_sql('title')}, {tokens_sql('description')},
                  {tokens_sql('content')}), lambda x: lower(x)) AS toks FROM w)
SELECT t.* EXCLUDE (toks), h.disaster_type, h.keyword_rank FROM t
JOIN hazard_terms h ON list_contains(t.toks, lower(h.disaster_type))
"""


def search_window_sql(days_back: int) -> str:
    return (
        "language = 'en' AND collected_at <= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND "
        f"CAST(pts AS DATE) BETWEEN DATE '2024-03-08' - INTERVAL {days_back} DAY AND DATE '2024-03-08'"
    )


SEARCH_ARTICLES_SQL = f"""
SELECT article_id, disaster_type, keyword_rank, url, publishedAt
FROM ({tagged_articles_sql(search_window_sql(7))})
"""

LATEST_PER_KEYWORD_SQL = f"""
SELECT disaster_type, rank, article_id, publishedAt
FROM (SELECT disaster_type, article_id, publishedAt,
             CAST(row_number() OVER (PARTITION BY disaster_type ORDER BY pts DESC, article_id) AS BIGINT) AS rank
      FROM ({tagged_articles_sql(search_window_sql(7))}))
WHERE rank <= 100
"""

UNION_FEEDS_SQL = f"""
SELECT 'corpus' AS origin, article_id AS item_id, disaster_type, url, publishedAt
FROM ({tagged_articles_sql(search_window_sql(7))})
UNION ALL
SELECT 'response' AS origin, r.response_id * 1000 + r.position AS item_id, r.disaster_type,
       r.e.url AS url, r.e.publishedAt AS publishedAt
FROM ({RESPONSE_ELEMENTS_SQL}) r
"""
