"""Further search keywords: words typical of a hazard that today's keywords miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.functions.text import lower_tokens, tokens_sql
from hazardgeo.sources.corpus import article_tokens
from hazardgeo.sources.tables import broadcast_if_small, keyword_table


def distinct_tokens(*columns: str) -> Column:
    return F.array_distinct(F.concat(*[lower_tokens(F.col(c)) for c in columns]))


def suggest_search_keywords(
    events: DataFrame, articles: DataFrame, hazard_terms: DataFrame,
    min_events: int = 5, min_share: float = 0.8, per_type: int = 10,
) -> DataFrame:
    """Per hazard type: the ``per_type`` typical words that find most further articles.

    A word is typical of a type when at least ``min_events`` stored events have it in title
    or description, and at least ``min_share`` of those are of the type. It finds the English
    articles that have it while no keyword occurs in them. Counting combines map-side, so a
    word that a third of all articles have costs one row per task.
    """
    keywords = keyword_table(hazard_terms).select(F.lower("disaster_type").alias("token")).distinct()
    words = events.select("disaster_type", F.explode(distinct_tokens("title", "description")).alias("token"))
    per_word = words.groupBy("token", "disaster_type").agg(F.count(F.lit(1)).alias("n")).groupBy("token").agg(
        F.sum("n").alias("event_count"), F.max(F.when(F.col("disaster_type").isNotNull(), F.struct("n", "disaster_type"))).alias("main")
    )
    share = F.col("main.n") / F.col("event_count")
    typical = per_word.where((F.col("event_count") >= min_events) & (share >= min_share)).select(
        "token", F.col("main.disaster_type").alias("disaster_type"), F.col("event_count").cast("long").alias("event_count"), share.alias("type_share")
    )
    typical = broadcast_if_small(typical.join(broadcast_if_small(keywords), "token", "left_anti"))
    # Of an article's words only typical ones and keywords matter; its copies are dropped with those.
    marked = typical.select("token", F.lit(False).alias("is_keyword")).unionByName(keywords.withColumn("is_keyword", F.lit(True)))
    found = articles.where(F.col("language") == "en").select("article_id", F.explode(F.array_distinct(article_tokens(articles))).alias("token"))
    per_article = found.join(broadcast_if_small(marked), "token").groupBy("article_id").agg(
        F.bool_or("is_keyword").alias("is_found"), F.collect_set("token").alias("tokens")
    )
    counts = per_article.where(~F.col("is_found")).select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).cast("long").alias("new_articles")
    )
    order = Window.partitionBy("disaster_type").orderBy(F.desc("new_articles"), "token")
    ranked = typical.join(counts, "token").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= per_type).select("disaster_type", "rank", "token", "event_count", "type_share", "new_articles")


# ---- the same result in SQL (DuckDB) ---------------------------------------------------


def lowered_sql(*columns: str) -> str:
    joined = "list_concat(" + ", ".join(map(tokens_sql, columns)) + ")"
    return f"list_distinct(list_transform({joined}, lambda x: lower(x)))"


SUGGEST_SEARCH_KEYWORDS_SQL = f"""
WITH w AS (SELECT doc_id, disaster_type, unnest({lowered_sql('title', 'description')}) AS token FROM disaster_events),
     n AS (SELECT token, count(*) AS event_count FROM w GROUP BY token HAVING count(*) >= 5),
     t AS (SELECT w.token, w.disaster_type, n.event_count, count(*) / n.event_count AS type_share
           FROM w JOIN n ON n.token = w.token WHERE w.disaster_type IS NOT NULL
           AND w.token NOT IN (SELECT lower(disaster_type) FROM hazard_terms)
           GROUP BY w.token, w.disaster_type, n.event_count HAVING count(*) >= 0.8 * n.event_count),
     a AS (SELECT DISTINCT article_id, {lowered_sql('title', 'description', 'content')} AS toks FROM articles WHERE language = 'en'),
     u AS (SELECT article_id, unnest(toks) AS token FROM a
           WHERE NOT list_has_any(toks, (SELECT list(lower(disaster_type)) FROM hazard_terms))),
     c AS (SELECT t.*, count(DISTINCT article_id) AS new_articles FROM t JOIN u ON u.token = t.token GROUP BY ALL)
SELECT disaster_type, rank, token, event_count, type_share, new_articles
FROM (SELECT *, row_number() OVER (PARTITION BY disaster_type ORDER BY new_articles DESC, token) AS rank FROM c)
WHERE rank <= 10
"""
