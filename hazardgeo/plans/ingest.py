"""Batch ingest: tagged articles to located events, stored once per URL.

The chain for one run is

    search (or unpack responses) -> per-keyword cap -> locate places
      -> drop null sources and unlocated rows -> first row per URL
      -> drop URLs already stored -> stamp -> append one batch

Articles that mention a keyword are deduplicated (copies collapse map-side)
without their texts. Places are matched where the texts are read, and only the
names found are sent to their article.
The location filter runs before the per-URL choice, so a copy without a place
never blocks a later copy that has one. The per-URL choice is an aggregate
(``min_by`` over an order key), which Spark combines map-side, so one URL
holding a large share of rows - null URLs form one group - is reduced before
the shuffle. The articles' texts are read again for the events that are stored. The URL check is a null-safe anti-join against the store; when
the batch's URLs are proven few they are broadcast and the store column is
only scanned. The located working set is checkpointed too, so storing, metrics
and quarantine reuse it instead of recomputing the search and place joins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardgeo.functions.time import parse_published, utc_literal, utc_sql
from hazardgeo.operators.places import RESOLVED_GAZETTEER_SQL, geocode_locations, locate, located_sql, nest_locations
from hazardgeo.sources.corpus import (
    latest_per_keyword,
    search_articles,
    search_window_sql,
    tag_articles,
    tagged_articles_sql,
)
from hazardgeo import schemas
from hazardgeo.sources.events import EventStore, stamp_events, write_quarantine
from hazardgeo.sources.json_files import read_json_arrays, write_json_lines
from hazardgeo.sources.responses import RESPONSE_ELEMENTS_SQL, unpack_responses
from hazardgeo.sources.tables import is_small, keyword_table

LAST = (1 << 63) - 1

STORED_FIELDS = [
    "title",
    "description",
    "content",
    "url",
    "urlToImage",
    "publishedAt",
    "source",
    "disaster_type",
    "locations",
]

# Read only when an event is stored.
ARTICLE_TEXTS = ["author", "title", "description", "content", "urlToImage"]

CORPUS_EVENT_COLUMNS = [
    "url",
    "article_id",
    "disaster_type",
    "title",
    "description",
    "content",
    "urlToImage",
    "publishedAt",
    "source",
    "locations",
    "added_to_db",
]


@dataclass
class IngestResult:
    """Outcome of one ingest run."""

    batch_id: int
    added: int
    events: DataFrame
    metrics: DataFrame | None
    rejected: DataFrame


def newest_first(published_ts: Column) -> Column:
    """Order key putting later instants first and unparseable ones last."""
    return F.coalesce(-F.unix_micros(published_ts), F.lit(LAST))


def with_places(
    rows: DataFrame,
    gazetteer: DataFrame,
    keys=("article_id",),
    mentions: DataFrame | None = None,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Add locations, location_count and located to raw article rows.

    Places come from title and description of rows whose source struct is not
    null; located is true when at least one place resolved and the source is
    present. A row may repeat (copies, several keywords); each distinct key is
    located once.

    ``mentions`` (keys..., name) replaces the gazetteer matcher by a recogniser of the
    caller's: the gazetteer then only resolves its names. Null names and names it lacks
    drop out alone, and repeats count once.

    ``texts`` holds the rows' keys, source, title and description if the rows come without
    them; what it has on other keys is left out.
    """
    keys = list(keys)
    if mentions is None:
        docs = (rows if texts is None else texts).where(F.col("source").isNotNull()).select(*keys, "title", "description")
        nested = locate(docs, gazetteer, keys)
    else:
        nested = nest_locations(geocode_locations(mentions.select(*keys, "name"), gazetteer), keys)
    joined = rows.join(nested, keys, "left")
    return joined.withColumn(
        "located", F.col("source").isNotNull() & F.col("locations").isNotNull()
    ).withColumn("location_count", F.coalesce("location_count", F.lit(0)).cast("long"))


def first_per_url(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The first row per URL under ``order`` (ascending); null URLs form one group.

    Written as a grouped ``min_by`` so it aggregates map-side before shuffling.
    """
    cols = rows.columns
    keyed = rows.select(
        F.col("url").alias("_url"),
        F.struct(*cols).alias("_row"),
        F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)]).alias("_key"),
    )
    return keyed.groupBy("_url").agg(F.min_by("_row", "_key").alias("_w")).select("_w.*")


def english(articles: DataFrame) -> DataFrame:
    return articles.where(F.col("language") == F.lit("en"))


def without_texts(rows: DataFrame) -> DataFrame:
    """What choosing among tagged articles needs; ``with_texts`` adds the rest."""
    return rows.select(*[c for c in rows.columns if c not in ARTICLE_TEXTS])


def texts_of(rows: DataFrame, articles: DataFrame) -> DataFrame:
    """The articles of ``rows`` if these are proven few, which are then broadcast; else all articles."""
    ids = rows.select("article_id").distinct()
    return articles.join(F.broadcast(ids), "article_id", "left_semi") if is_small(ids) else articles


def with_texts(chosen: DataFrame, articles: DataFrame) -> DataFrame:
    """The chosen rows, at most one per article, with their texts from ``articles`` and whatever
    else these have and the rows lack.

    Copies of an article are dropped after the join, which has brought them together."""
    missing = [c for c in articles.columns if c not in chosen.columns]
    return chosen.join(articles.select("article_id", *missing), "article_id").dropDuplicates(["article_id"])


def exclude_stored(
    rows: DataFrame, stored_urls: DataFrame, candidate_urls: DataFrame | None = None
) -> DataFrame:
    """Rows whose URL is not stored yet; null equals a stored null URL.

    When the rows carry a proven-small set of URLs, that set is broadcast and
    the store's URLs are first cut down to the ones it holds, so the store is
    only scanned and probed, never shuffled; the final anti-join then runs
    against that short list. Otherwise the store's URLs are shuffled once.
    ``candidate_urls`` may give a cheaper superset of the rows' URLs (for
    example from a checkpointed working set) to size and broadcast.
    """
    stored = stored_urls.select(F.col("url").alias("_stored_url"))
    source = rows if candidate_urls is None else candidate_urls
    candidates = source.select(F.col("url").alias("_candidate_url")).distinct()
    if is_small(candidates):
        hits = stored.join(
            F.broadcast(candidates),
            stored["_stored_url"].eqNullSafe(candidates["_candidate_url"]),
            "left_semi",
        ).distinct()
        return rows.join(F.broadcast(hits), rows["url"].eqNullSafe(hits["_stored_url"]), "left_anti")
    return rows.join(stored, rows["url"].eqNullSafe(stored["_stored_url"]), "left_anti")


def rejected_articles(rows: DataFrame, unlocated: bool = False) -> DataFrame:
    """Quarantine rows for articles whose source struct is null and, with
    ``unlocated``, for those without a resolved place."""
    reason = F.when(F.col("source").isNull(), F.lit("null_source"))
    if unlocated:
        reason = reason.when(~F.col("located"), F.lit("no_location"))
    items = rows.select(
        F.lit("article").alias("origin"), F.col("article_id").cast("string").alias("item"), reason.alias("reason")
    )
    return items.where(F.col("reason").isNotNull()).dropDuplicates()


def stored_report(rows: DataFrame, path: str) -> DataFrame:
    """Write a run's report to a new folder below ``path`` and read it back.

    A replayed run leaves the reports of earlier tries as they are."""
    target = f"{path.rstrip('/')}/run={uuid.uuid4()}"
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def flatten_event(rows: DataFrame) -> DataFrame:
    """Raw article rows to the stored shape: source reduced to its name."""
    return rows.withColumn("source", F.col("source.name"))


def keyword_metrics(
    working: DataFrame, added: DataFrame, hazard_terms: DataFrame
) -> DataFrame:
    """Per keyword found, located and added counts plus a total row (null type).

    found counts distinct articles per keyword, located those with a place and
    a source; the total row sums the keyword rows.
    """
    found = working.groupBy("disaster_type").agg(
        F.countDistinct("article_id").alias("found"),
        F.countDistinct(F.when(F.col("located"), F.col("article_id"))).alias("located"),
    )
    stored = added.groupBy("disaster_type").agg(F.count(F.lit(1)).alias("added"))
    per_keyword = (
        keyword_table(hazard_terms)
        .join(found, "disaster_type", "left")
        .join(stored, "disaster_type", "left")
        .select(
            "keyword_rank",
            "disaster_type",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("found", "located", "added")],
        )
    )
    total = per_keyword.agg(
        F.lit(None).cast("long").alias("keyword_rank"),
        F.lit(None).cast("string").alias("disaster_type"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("found", "located", "added")],
    )
    return per_keyword.unionByName(total)


def corpus_events_from_store(store: EventStore, batch_id: int) -> DataFrame:
    """A stored corpus batch in the ingest output shape (added_to_db as timestamp)."""
    return store.batch(batch_id).select(
        *[c for c in CORPUS_EVENT_COLUMNS if c != "added_to_db"],
        F.try_to_timestamp(F.col("added_to_db")).alias("added_to_db"),
    )


def ingest_corpus_batch(
    articles: DataFrame,
    hazard_terms: DataFrame,
    gazetteer: DataFrame,
    store: EventStore,
    as_of: datetime,
    days_back: int | None = 2,
    per_keyword: int | None = 100,
    batch_id: int | None = None,
    quarantine_path: str | None = None,
    collected_bound: bool = True,
    with_metrics: bool = True,
    metrics_path: str | None = None,
    quarantine_unlocated: bool = False,
    mentions: DataFrame | None = None,
) -> IngestResult:
    """One scheduled run over the corpus; appends one batch to ``store``.

    Candidates are English articles landed by ``as_of`` with a UTC publication
    date in the ``days_back`` window, tagged with every keyword they mention,
    capped to the ``per_keyword`` newest per keyword. Per URL the first by
    keyword_rank, newer publication, article_id wins. ``days_back=None`` and
    ``per_keyword=None`` give the uncapped, undated backfill, where unparseable
    publication texts rank after every parseable one. The per-keyword metrics
    are kept below ``metrics_path`` if it is given, one folder per batch.
    ``mentions`` (article_id, name) are the places each article names, if the
    caller has a recogniser of its own.
    """
    if batch_id is None:
        batch_id = store.next_batch_id()
    tagged = search_articles(
        articles, hazard_terms, as_of, days_back, collected_bound=collected_bound
    )
    kept, texts = without_texts(tagged), english(articles)
    if per_keyword is not None:
        kept = latest_per_keyword(kept, per_keyword).checkpoint()
        texts = texts_of(kept, texts)
    working = with_places(kept, gazetteer, mentions=mentions, texts=texts).checkpoint()
    order = [F.col("keyword_rank"), newest_first(F.col("published_ts")), F.col("article_id")]
    winners = first_per_url(working.where("located"), order)
    located = working.where("located")
    new = exclude_stored(winners, store.urls_among(located, exclude_batch=batch_id), located)
    rows = stamp_events(flatten_event(with_texts(new, texts)), utc_literal(as_of))
    store.append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, count=False)
    events = corpus_events_from_store(store, batch_id)
    added = events.count()
    rejected = rejected_articles(working, quarantine_unlocated)
    if quarantine_path:
        write_quarantine(rejected, quarantine_path, batch_id)
    metrics = keyword_metrics(working, events, hazard_terms) if with_metrics else None
    if metrics is not None and metrics_path:
        metrics = stored_report(metrics, f"{metrics_path.rstrip('/')}/batch_id={int(batch_id)}")
    return IngestResult(batch_id, added, events, metrics, rejected)


def backfill_corpus(
    articles: DataFrame,
    hazard_terms: DataFrame,
    gazetteer: DataFrame,
    store: EventStore,
    as_of: datetime,
    batch_id: int | None = None,
    quarantine_path: str | None = None,
    mentions: DataFrame | None = None,
) -> IngestResult:
    """The whole English corpus at once: no date window, landing bound or cap.

    Articles without a source or a place are quarantined. ``mentions`` are as in
    ``ingest_corpus_batch``."""
    return ingest_corpus_batch(
        articles,
        hazard_terms,
        gazetteer,
        store,
        as_of,
        days_back=None,
        per_keyword=None,
        batch_id=batch_id,
        quarantine_path=quarantine_path,
        collected_bound=False,
        with_metrics=False,
        quarantine_unlocated=True,
        mentions=mentions,
    )


def response_items(responses: DataFrame, hazard_terms: DataFrame) -> DataFrame:
    """Unpacked response elements with an item id (response_id * 1000 + position)."""
    return unpack_responses(responses, hazard_terms).withColumn(
        "item_id", F.col("response_id") * 1000 + F.col("position")
    )


def element_number() -> Column:
    """A number for each response element that holds for up to a million in one response."""
    return F.shiftleft("response_id", 20) + F.col("position")


def arrival_order() -> list[Column]:
    """Arrival order of response elements: requested_at, keyword_rank (unlisted
    keywords last), array position, response_id."""
    return [
        F.col("requested_at"),
        F.coalesce(F.col("keyword_rank"), F.lit(LAST)),
        F.col("position"),
        F.col("response_id"),
    ]


def process_articles(responses: DataFrame, hazard_terms: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Located events of every successful response element, before any URL
    deduplication; elements with a null source or no resolved place drop out."""
    items = response_items(responses, hazard_terms)
    located = with_places(items, gazetteer, keys=("response_id", "position"))
    return flatten_event(located.where("located"))


def dedupe_by_url(processed: DataFrame) -> DataFrame:
    """Within one batch, the first located element per URL in arrival order."""
    return first_per_url(processed, arrival_order())


def ingest_responses_batch(
    responses: DataFrame,
    hazard_terms: DataFrame,
    gazetteer: DataFrame,
    store: EventStore,
    as_of: datetime,
    batch_id: int | None = None,
    quarantine_path: str | None = None,
) -> IngestResult:
    """Store new located events from landed search responses as one batch."""
    if batch_id is None:
        batch_id = store.next_batch_id()
    items = response_items(responses, hazard_terms)
    working = with_places(items, gazetteer, keys=("response_id", "position")).checkpoint()
    winners = dedupe_by_url(flatten_event(working.where("located")))
    located = working.where("located")
    new = exclude_stored(
        winners, store.urls_among(located, exclude_batch=batch_id), located
    ).checkpoint()
    numbered = new.withColumn("element", element_number())
    rows = stamp_events(numbered, utc_literal(as_of), id_column="element", origin=1).withColumn(
        "article_id", F.lit(None).cast("long")
    )
    added = store.append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
    events = new.select(
        "url",
        "response_id",
        "position",
        "disaster_type",
        "title",
        "description",
        "content",
        "urlToImage",
        "publishedAt",
        "source",
        "locations",
        utc_literal(as_of).alias("added_to_db"),
    )
    rejected = (
        working.where(F.col("source").isNull())
        .select(
            F.lit("response").alias("origin"),
            F.concat_ws(":", F.col("response_id").cast("string"), F.col("position").cast("string")).alias("item"),
            F.lit("null_source").alias("reason"),
        )
    )
    if quarantine_path:
        write_quarantine(rejected, quarantine_path, batch_id)
    return IngestResult(batch_id, added, events, None, rejected)


def midnight(day: Column) -> Column:
    """00:00:00 UTC of a date column, as a timestamp (the session zone is UTC)."""
    return F.to_timestamp(day)


def scheduled_ingest_series(
    articles: DataFrame,
    hazard_terms: DataFrame,
    gazetteer: DataFrame,
    store: EventStore,
    first_day: date,
    last_day: date,
    days_back: int = 2,
    per_keyword: int = 100,
    first_batch_id: int | None = None,
    metrics_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Daily runs at 00:00 UTC of every day from ``first_day`` to ``last_day``.

    Equivalent to running ``ingest_corpus_batch`` once per day in order, each run
    seeing the store left by earlier runs, but planned as one job: an article is
    a candidate of at most ``days_back + 1`` runs (publication date to
    publication date + days_back, and not before it landed), so candidates are
    exploded per run and capped per (run, keyword) in one window. A URL is
    stored by the first run that locates it, with that run's winner. Every
    run's events land in their own store batch in one write.

    Returns (events with the storing run's as_of, one metrics row per run); the
    metrics are kept below ``metrics_path`` if it is given.
    """
    if first_batch_id is None:
        first_batch_id = store.next_batch_id()
    last_batch_id = first_batch_id + (last_day - first_day).days
    dated = english(articles).withColumn("published_ts", parse_published(F.col("publishedAt")))
    pub_day = F.to_date(F.col("published_ts"))
    landed_day = F.to_date(F.col("collected_at"))
    first_run = F.when(
        F.col("collected_at") == midnight(landed_day), landed_day
    ).otherwise(F.date_add(landed_day, 1))
    lo = F.greatest(pub_day, first_run, F.lit(first_day))
    hi = F.least(F.date_add(pub_day, days_back), F.lit(last_day))
    runs = F.when(pub_day.isNotNull() & (lo <= hi), F.sequence(lo, hi))
    with_runs = dated.withColumn("_runs", runs).where(F.col("_runs").isNotNull())
    tagged = tag_articles(with_runs, hazard_terms).withColumn(
        "run_day", F.explode("_runs")
    ).drop("_runs")
    ranked = tagged.withColumn(
        "_rank",
        F.dense_rank().over(
            Window.partitionBy(
                "run_day", "disaster_type"
            ).orderBy(F.col("published_ts").desc_nulls_last(), F.col("article_id").asc())
        ),
    )
    kept = (
        ranked.where(F.col("_rank") <= per_keyword)
        .drop("_rank")
        .dropDuplicates(["run_day", "disaster_type", "article_id"])
    )
    working = with_places(kept.checkpoint(), gazetteer).withColumn(
        "batch_id",
        (F.lit(first_batch_id) + F.datediff(F.col("run_day"), F.lit(first_day))).cast("long"),
    ).checkpoint()
    order = [
        F.col("run_day"),
        F.col("keyword_rank"),
        newest_first(F.col("published_ts")),
        F.col("article_id"),
    ]
    winners = first_per_url(working.where("located"), order)
    new = exclude_stored(winners, store.urls(first_batch_id, last_batch_id), working.where("located"))
    rows = stamp_events(flatten_event(new), midnight(F.col("run_day")))
    store.append_partitioned(rows, first_batch_id, last_batch_id)
    events = store.batch(first_batch_id, last_batch_id).select(
        "url",
        "article_id",
        "disaster_type",
        "publishedAt",
        "source",
        "locations",
        F.try_to_timestamp(F.col("added_to_db")).alias("added_to_db"),
        "batch_id",
    )
    per_run = working.groupBy("batch_id", "run_day").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("located")).alias("located"),
    )
    added = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("added"))
    days = (last_day - first_day).days + 1
    spark = articles.sparkSession
    all_runs = spark.range(days).select(
        (F.col("id") + F.lit(first_batch_id)).alias("batch_id"),
        midnight(F.date_add(F.lit(first_day), F.col("id").cast("int"))).alias("as_of"),
    )
    metrics = (
        all_runs.join(per_run.drop("run_day"), "batch_id", "left")
        .join(added, "batch_id", "left")
        .select(
            "batch_id",
            "as_of",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("found", "located", "added")],
        )
    )
    if metrics_path:
        metrics = stored_report(metrics, f"{metrics_path.rstrip('/')}/first_batch={int(first_batch_id)}")
    return events, metrics


def replay_ingest_batch(
    articles: DataFrame,
    hazard_terms: DataFrame,
    gazetteer: DataFrame,
    store: EventStore,
    as_of: datetime,
    days_back: int = 2,
) -> DataFrame:
    """Run the same batch twice against one store; the second run adds nothing.

    One row: first_added, second_added and store_rows afterwards.
    """
    first = ingest_corpus_batch(articles, hazard_terms, gazetteer, store, as_of, days_back)
    second = ingest_corpus_batch(articles, hazard_terms, gazetteer, store, as_of, days_back)
    store_rows = store.read().count()
    spark = articles.sparkSession
    return spark.createDataFrame(
        [(first.added, second.added, store_rows)],
        "first_added bigint, second_added bigint, store_rows bigint",
    )




# A tagged raw article as the collector dumps it: nested raw fields plus the
# searched keyword. Other fields of a dumped element are ignored.
TAGGED_RAW = T.StructType(schemas.RAW_ARTICLE_FIELDS + [T.StructField("disaster_type", T.StringType())])

PROCESSED_COLUMNS = [
    "position",
    "title",
    "description",
    "content",
    "url",
    "urlToImage",
    "publishedAt",
    "source",
    "disaster_type",
    "locations",
]


@dataclass
class RawFileResult:
    """Outcome of processing raw news files."""

    processed: DataFrame
    skipped: DataFrame
    counts: DataFrame


def process_raw_news_file(
    spark, input_path: str, gazetteer: DataFrame, output_path: str, report_path: str | None = None
) -> RawFileResult:
    """Read raw news files (each one JSON array), keep located elements, write
    them as JSON Lines with nulls kept and report kept and total counts.

    Each element is processed on its own (no URL deduplication). An element
    with a null source is skipped with reason null_source, one without a
    resolved place with reason no_location; a file that is not an array is
    reported as not_a_json_array. Positions are array indexes within a file; an
    array too long for one file can lie in folders ``first_position=N``, which
    tell the index of their file's first element.
    The skipped elements and the counts are kept below ``report_path`` if given.
    """
    rows, malformed = read_json_arrays(spark, input_path, TAGGED_RAW)
    if "first_position" in rows.columns:
        rows = rows.withColumn("position", F.col("first_position") + F.col("position")).drop("first_position")
    located = with_places(rows, gazetteer, keys=("file", "position")).checkpoint()
    processed = flatten_event(located.where("located")).select(*PROCESSED_COLUMNS)
    write_json_lines(processed, output_path)
    reason = F.when(F.col("source").isNull(), F.lit("null_source")).otherwise(F.lit("no_location"))
    skipped = located.where(~F.col("located")).select(
        "file", "position", reason.alias("reason")
    ).unionByName(malformed.select("file", F.lit(None).cast("long").alias("position"), "reason"))
    counts = located.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("located")).cast("long").alias("kept"),
    )
    if report_path:
        skipped = stored_report(skipped, f"{report_path.rstrip('/')}/skipped")
        counts = stored_report(counts, f"{report_path.rstrip('/')}/counts")
    written = spark.read.schema(processed.schema).json(output_path)
    return RawFileResult(written, skipped, counts)


# ---- the same results in SQL (DuckDB); stored tables: disaster_events -----------------

AS_OF_SQL = "TIMESTAMP '2024-03-08 00:00:00'"
LAST_SQL = "9223372036854775807"


def corpus_events_sql(window: str, cap: int | None, order: str, stamp: str, located: str | None = None) -> str:
    """Stored events of one corpus run: tagged candidates in ``window``, at most
    ``cap`` per keyword, located (by ``located``, rows (doc, locations), if given),
    first per URL by ``order``, new URLs only."""
    located = located or located_sql("SELECT article_id AS doc, title, description FROM capped WHERE source IS NOT NULL")
    capped = "SELECT * FROM tagged"
    if cap is not None:
        capped = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY disaster_type
                     ORDER BY pts DESC, article_id) AS rk FROM tagged) WHERE rk <= {cap}"""
    return f"""
WITH tagged AS ({tagged_articles_sql(window)}),
     capped AS ({capped}),
     loc AS ({located}),
     ok AS (SELECT c.*, l.locations FROM capped c JOIN loc l ON l.doc = c.article_id
            WHERE c.source IS NOT NULL),
     win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY {order}) AS r1 FROM ok)
             WHERE r1 = 1),
     new AS (SELECT * FROM win w
             WHERE NOT EXISTS (SELECT 1 FROM disaster_events e WHERE e.url IS NOT DISTINCT FROM w.url))
SELECT url, article_id, disaster_type, title, description, content, urlToImage, publishedAt,
       source.name AS source, locations, {stamp} AS added_to_db
FROM new
"""


SCHEDULED_ORDER_SQL = "keyword_rank, pts DESC NULLS LAST, article_id"

INGEST_CORPUS_BATCH_SQL = corpus_events_sql(search_window_sql(2), 100, SCHEDULED_ORDER_SQL, AS_OF_SQL)

BACKFILL_CORPUS_SQL = corpus_events_sql("language = 'en'", None, SCHEDULED_ORDER_SQL, AS_OF_SQL)

MARKED_PLACES_SQL = f"""
SELECT doc, list({{'name': m.name, 'latitude': latitude, 'longitude': longitude, 'address': address}} ORDER BY m.name) AS locations
FROM (SELECT DISTINCT article_id AS doc, s.text AS name FROM (SELECT article_id, unnest(spans) AS s FROM entity_annotations)
      WHERE s.label IN ('GPE', 'LOC')) m JOIN ({RESOLVED_GAZETTEER_SQL}) r ON r.name = m.name GROUP BY doc
"""

INGEST_SUPPLIED_MENTIONS_SQL = corpus_events_sql(
    "language = 'en'", None, SCHEDULED_ORDER_SQL, "TIMESTAMP '2024-07-01 00:00:00'", MARKED_PLACES_SQL
)

INGEST_METRICS_SQL = f"""
WITH tagged AS ({tagged_articles_sql(search_window_sql(2))}),
     capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY disaster_type
                ORDER BY pts DESC, article_id) AS rk FROM tagged) WHERE rk <= 100),
     loc AS ({located_sql("SELECT article_id AS doc, title, description FROM capped WHERE source IS NOT NULL")}),
     found AS (SELECT disaster_type, count(*) AS found,
                      count(*) FILTER (WHERE source IS NOT NULL
                                       AND article_id IN (SELECT doc FROM loc)) AS located
               FROM capped GROUP BY disaster_type),
     added AS (SELECT disaster_type, count(*) AS added FROM ({INGEST_CORPUS_BATCH_SQL}) GROUP BY disaster_type),
     per AS (SELECT h.disaster_type, CAST(coalesce(f.found, 0) AS BIGINT) AS found,
                    CAST(coalesce(f.located, 0) AS BIGINT) AS located,
                    CAST(coalesce(a.added, 0) AS BIGINT) AS added
             FROM hazard_terms h LEFT JOIN found f ON f.disaster_type = h.disaster_type
             LEFT JOIN added a ON a.disaster_type = h.disaster_type)
SELECT * FROM per
UNION ALL
SELECT NULL, CAST(sum(found) AS BIGINT), CAST(sum(located) AS BIGINT), CAST(sum(added) AS BIGINT) FROM per
"""

REPLAY_INGEST_BATCH_SQL = f"""
SELECT CAST(n AS BIGINT) AS first_added, CAST(0 AS BIGINT) AS second_added,
       CAST(n + (SELECT count(*) FROM disaster_events) AS BIGINT) AS store_rows
FROM (SELECT count(*) AS n FROM ({INGEST_CORPUS_BATCH_SQL}))
"""

APPEND_EVENTS_SQL = f"""
SELECT 'old' AS origin, url, doc_id AS doc_or_article, disaster_type, added_to_db FROM disaster_events
UNION ALL
SELECT 'new', url, CAST(article_id AS VARCHAR), disaster_type, '2024-03-08T00:00:00.000000'
FROM ({BACKFILL_CORPUS_SQL})
"""

SCHEDULED_INGEST_SERIES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS run_day
              FROM range(DATE '2024-01-02', DATE '2024-07-02', INTERVAL 1 DAY) AS t(d)),
     base AS ({tagged_articles_sql("language = 'en' AND pts IS NOT NULL")}),
     cand AS (SELECT b.*, d.run_day FROM base b JOIN days d
              ON {utc_sql('b.collected_at')} <= CAST(d.run_day AS TIMESTAMP)
              AND CAST(b.pts AS DATE) BETWEEN d.run_day - INTERVAL 2 DAY AND d.run_day),
     capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_day, disaster_type
                ORDER BY pts DESC, article_id) AS rk FROM cand) WHERE rk <= 100),
     loc AS ({located_sql("SELECT DISTINCT article_id AS doc, title, description FROM capped WHERE source IS NOT NULL")}),
     ok AS (SELECT c.*, l.locations FROM capped c JOIN loc l ON l.doc = c.article_id
            WHERE c.source IS NOT NULL),
     win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url
             ORDER BY run_day, keyword_rank, pts DESC, article_id) AS r1 FROM ok) WHERE r1 = 1)
SELECT url, article_id, disaster_type, publishedAt, source.name AS source, locations,
       CAST(run_day AS TIMESTAMP) AS added_to_db
FROM win w WHERE NOT EXISTS (SELECT 1 FROM disaster_events e WHERE e.url IS NOT DISTINCT FROM w.url)
"""

RESPONSE_LOCATED_SQL = f"""
WITH el AS (SELECT r.*, h.keyword_rank FROM ({RESPONSE_ELEMENTS_SQL}) r
            LEFT JOIN hazard_terms h ON h.disaster_type = r.disaster_type),
     loc AS ({located_sql("SELECT {'r': response_id, 'p': position} AS doc, e.title AS title, "
                          "e.description AS description FROM el WHERE e.source IS NOT NULL")})
SELECT el.*, loc.locations FROM el JOIN loc ON loc.doc = {{'r': el.response_id, 'p': el.position}}
WHERE el.e.source IS NOT NULL
"""

PROCESS_ARTICLES_SQL = f"""
SELECT response_id, position, e.title AS title, e.description AS description, e.content AS content,
       e.url AS url, e.urlToImage AS urlToImage, e.publishedAt AS publishedAt, e.source.name AS source,
       disaster_type, locations
FROM ({RESPONSE_LOCATED_SQL})
"""

RESPONSE_WINNERS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY e.url ORDER BY requested_at,
                      coalesce(keyword_rank, {LAST_SQL}), position, response_id) AS r1
               FROM ({RESPONSE_LOCATED_SQL}))
WHERE r1 = 1
"""

DEDUPE_BY_URL_SQL = f"""
SELECT e.url AS url, response_id, position, disaster_type FROM ({RESPONSE_WINNERS_SQL})
"""

INGEST_RESPONSES_BATCH_SQL = f"""
SELECT e.url AS url, response_id, position, disaster_type, e.title AS title, e.description AS description,
       e.content AS content, e.urlToImage AS urlToImage, e.publishedAt AS publishedAt,
       e.source.name AS source, locations, {AS_OF_SQL} AS added_to_db
FROM ({RESPONSE_WINNERS_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM disaster_events s WHERE s.url IS NOT DISTINCT FROM w.e.url)
"""
