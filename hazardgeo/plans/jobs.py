"""Runnable jobs over a folder of input tables.

Each ``run_*`` function takes a session and the folder holding the Parquet
tables (articles, search_responses, gazetteer, hazard_terms, disaster_events,
signups, alert_prefs), reads what it needs with declared schemas and returns
the job's result as a DataFrame. Jobs that write take their output folders as
arguments. Times are UTC; ``DEFAULT_AS_OF`` is the reporting instant used when
a caller gives none, and the page-filter defaults follow from it (the seven
days before it, end day excluded).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.functions.time import date_text, utc_literal
from hazardgeo.operators import corpus_reports as C
from hazardgeo.operators import insights as I
from hazardgeo.operators import monitor as M
from hazardgeo.operators import places as P
from hazardgeo.operators.country_situation import country_situation_report
from hazardgeo.operators.event_forecast import forecast_hazard_events
from hazardgeo.operators.first_reports import source_first_reports
from hazardgeo.operators.follow_on_hazards import follow_on_hazards
from hazardgeo.operators.incidents import disaster_incidents
from hazardgeo.operators.keyword_suggestions import suggest_search_keywords
from hazardgeo.operators import subscribers as S
from hazardgeo.plans import ingest as G
from hazardgeo.plans.daily_loads import load_responses_by_day
from hazardgeo.plans.refresh import refresh_event_locations
from hazardgeo.sources.corpus import latest_per_keyword, search_articles, distinct_tagged
from hazardgeo.schemas import SUBSCRIBER_SETTINGS, SUBSCRIBERS
from hazardgeo.sources.event_months import compact_events
from hazardgeo.sources.events import EventStore, path_exists, read_events, write_quarantine
from hazardgeo.sources.json_files import read_json_lines, write_json_lines
from hazardgeo.sources.responses import RAW_NEWS, raw_news, response_error_report, unpack_responses
from hazardgeo.session import new_work_path
from hazardgeo.sources.tables import read_table, table_path

DEFAULT_AS_OF = datetime(2024, 3, 8, tzinfo=timezone.utc)
DEFAULT_TYPE = "All"
DEFAULT_FROM = date_text(DEFAULT_AS_OF, 7)
DEFAULT_TO = date_text(DEFAULT_AS_OF)
SERIES_FIRST_DAY = date(2024, 1, 2)
SERIES_LAST_DAY = date(2024, 7, 1)
LABELLED_AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)
SITUATION_FROM = date(2024, 3, 1)
SITUATION_TO = date(2024, 3, 31)
FORECAST_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FORECAST_AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _events(spark, folder):
    return read_table(spark, folder, "disaster_events")


def _facts(spark, folder):
    return I.event_facts(_events(spark, folder))


def _countries(spark, folder):
    return I.event_countries(_facts(spark, folder))


def _filtered(spark, folder, disaster_type=DEFAULT_TYPE, from_date=DEFAULT_FROM, to_date=DEFAULT_TO):
    return M.filter_events(_events(spark, folder), disaster_type, from_date, to_date)


# ---- insights ------------------------------------------------------------


def run_event_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored event with a parseable publication time: UTC date parts, distinct countries and location count."""
    return _facts(spark, folder)


def run_event_countries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored event and distinct country it names, with the event's type."""
    return _countries(spark, folder).select("doc_id", "country", "disaster_type")


def run_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per hazard type (null types left out)."""
    return I.type_distribution(_facts(spark, folder))


def run_top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten news sources with the most stored events, ranked."""
    return I.top_sources(_facts(spark, folder))


def run_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Events per month and type over the months and types that occur, zero-filled."""
    return I.monthly_trends(_facts(spark, folder))


def run_weekday_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC weekday, seven rows from Monday; null for a weekday without events."""
    return I.weekday_distribution(_facts(spark, folder))


def run_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen countries named by the most events, ranked; an event counts once per country."""
    return I.top_countries(_countries(spark, folder))


def run_top_country_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event and country pairs for the five most-named countries."""
    return I.top_country_events(_countries(spark, folder))


def run_country_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Which hazard types affect the five most-named countries: events per country and type."""
    return I.country_type_breakdown(_countries(spark, folder))


def run_country_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Events per country and month, to follow where hazards cluster over time."""
    return I.country_monthly_trends(_countries(spark, folder))


def run_source_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Events per news source and hazard type."""
    return I.source_type_matrix(_facts(spark, folder))


def run_daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC publication day and type, with a running total per type."""
    return I.daily_event_counts(_facts(spark, folder))


def run_events_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Per location name: events naming it, mentions and mean stored coordinates."""
    return I.events_by_place(_events(spark, folder))


def run_event_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Events and mentions per 1-degree map cell and type, for a heat layer."""
    return I.event_heatmap_cells(_events(spark, folder))


def run_emerging_hotspots(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Countries whose last week of events outruns their rate of the four weeks before."""
    return I.emerging_hotspots(_countries(spark, folder), as_of)


def run_disaster_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events grouped into incidents: one hazard at one place, no pause above 48 hours."""
    return disaster_incidents(_events(spark, folder))


def run_country_situation_report(spark: SparkSession, folder: str, from_date: date = SITUATION_FROM,
                                 to_date: date = SITUATION_TO) -> DataFrame:
    """Per country: events of the period and of the one before, main hazard, places and latest news."""
    return country_situation_report(_events(spark, folder), from_date, to_date)


def run_follow_on_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordered pair of hazard types: how often and how soon one is reported near the other."""
    return follow_on_hazards(_events(spark, folder))


def run_forecast_hazard_events(spark: SparkSession, folder: str, start: datetime = FORECAST_START,
                               as_of: datetime = FORECAST_AS_OF) -> DataFrame:
    """Expected events per country and hazard type for the coming week, and past forecasts beside what happened."""
    return forecast_hazard_events(_events(spark, folder), start, as_of)


def run_source_first_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per news source: how many stored events it was the first to publish."""
    return source_first_reports(_events(spark, folder), *_ingest_inputs(spark, folder))


def run_suggest_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Words typical of each hazard type that find English articles today's keywords miss."""
    return suggest_search_keywords(_events(spark, folder), _t(spark, folder, "articles"), _t(spark, folder, "hazard_terms"))


def run_stored_duplicate_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URLs the event store holds more than once, with first and last doc_id."""
    return I.stored_duplicate_urls(_events(spark, folder))


def run_approx_distinct_places(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: estimated distinct place names (HyperLogLog++) and exact event count."""
    return I.approx_distinct_places(_events(spark, folder))


def run_insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """All six insight reports from one derivation of the facts, as one long
    table: report, key, subkey, event_count (null for an empty weekday)."""
    from hazardgeo.plans.reports import insights_report

    return insights_report(_events(spark, folder))


# ---- monitoring page -----------------------------------------------------


def run_filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events of the page's default filter: all types, the seven days before the reporting date, end day excluded."""
    return _filtered(spark, folder).select("doc_id", "disaster_type", "publishedAt", "url")


def run_recent_events(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored events published in the seven days before the reporting instant, no upper bound."""
    return M.recent_events(_events(spark, folder), as_of).select(
        "doc_id", "publishedAt", "disaster_type", "title"
    )


def run_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring page's event listing, place names joined into one text."""
    return M.event_table(_filtered(spark, folder))


def details_request(events: DataFrame) -> DataFrame:
    """The sample request for detail cards: every doc_id ending in hex digit 0."""
    return events.select("doc_id").where(F.col("doc_id").endswith("0"))


def run_event_details(spark: SparkSession, folder: str) -> DataFrame:
    """Detail cards for a requested set of doc_ids (those ending in hex digit 0)."""
    events = _events(spark, folder)
    return M.event_details(events, details_request(events))


def run_map_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One map point per stored event and location, with colour, tooltip and popup fields."""
    return M.map_markers(_events(spark, folder))


def run_total_events(spark: SparkSession, folder: str) -> DataFrame:
    """Number of events matching the page's default filter."""
    return M.total_events(_filtered(spark, folder))


def run_most_common_type(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent type among filtered events, capitalised, first-stored type winning ties."""
    return M.most_common_type(_filtered(spark, folder))


def run_affected_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location mentions summed over filtered events."""
    return M.affected_locations(_filtered(spark, folder))


def run_most_recent_type(spark: SparkSession, folder: str) -> DataFrame:
    """The capitalised type of the filtered event with the greatest publication text."""
    return M.most_recent_type(_filtered(spark, folder))


def run_dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline figures of the monitoring page in one row."""
    return M.dashboard_kpis(_filtered(spark, folder))


def run_active_ticker(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ticker text of the first ten recent events in storage order."""
    return M.active_ticker(M.recent_events(_events(spark, folder), as_of))


def run_home_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monitoring page from one filtered scan, one row per element:
    figures, map markers, listing rows, detail cards and ticker."""
    from hazardgeo.plans.reports import home_dashboard

    events = _events(spark, folder)
    return home_dashboard(events, DEFAULT_AS_OF, details_request(events))


def run_filter_events_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events naming the most-mentioned place, by name or as their country."""
    events = _events(spark, folder)
    place = M.most_named_place(events)
    if place is None:
        return M.filter_events_by_location(events, "").where(F.lit(False))
    return M.filter_events_by_location(events, place)


# ---- places --------------------------------------------------------------


def _mentions(spark, folder):
    articles = _t(spark, folder, "articles")
    return P.extract_locations(articles, _t(spark, folder, "gazetteer"), tasks=P.place_tasks(articles))


def run_extract_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer places (GPE, LOC) each corpus article names in title and description."""
    return _mentions(spark, folder)


def run_folded_place_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Places each corpus article names in any case or accent spelling, and
    whether exact matching finds them too."""
    return P.folded_place_mentions(_t(spark, folder, "articles"), _t(spark, folder, "gazetteer"))


def run_distinct_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per article, its distinct place names, sorted."""
    return P.distinct_mentions(_mentions(spark, folder))


def run_geocode_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each found place name resolved to one coordinate pair and address."""
    return P.geocode_locations(_mentions(spark, folder), _t(spark, folder, "gazetteer")).select(
        "article_id", "name", "latitude", "longitude", "address"
    )


def _nested(spark, folder):
    gazetteer = _t(spark, folder, "gazetteer")
    return P.nest_locations(P.geocode_locations(_mentions(spark, folder), gazetteer))


def run_nest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Per article, its resolved places as one name-sorted array."""
    return _nested(spark, folder)


def run_keep_located(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus article with whether it has a resolved place, and how many."""
    return P.keep_located(_t(spark, folder, "articles"), _nested(spark, folder))


def run_place_entity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Places recognised by the statistical model trained on the corpus, one
    row per recognised span of every article."""
    from hazardgeo.operators import place_model

    fitted = place_model.train_place_model(_t(spark, folder, "articles"), _t(spark, folder, "gazetteer"))
    return place_model.recognised_places(fitted)


def run_compare_place_finders(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Names that readers labelled in articles beside those that gazetteer matching and a
    recogniser trained on readers' labels find. Precision, recall and F1 of both finders are
    written to ``report_path`` (a fresh shared folder when none is given)."""
    from hazardgeo.operators import place_tagger

    compared = place_tagger.compare_place_finders(
        _t(spark, folder, "articles"), _t(spark, folder, "entity_annotations"), _t(spark, folder, "gazetteer")
    ).checkpoint()
    place_tagger.finder_scores(compared).write.parquet(report_path or new_work_path(spark, "finder-scores"))
    return compared


def run_ungeocoded_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Found place names that no gazetteer row can resolve, with article counts."""
    return P.ungeocoded_mentions(_mentions(spark, folder), _t(spark, folder, "gazetteer"))


def run_gazetteer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Articles naming each resolvable gazetteer place, zero included."""
    return P.gazetteer_coverage(_mentions(spark, folder), _t(spark, folder, "gazetteer"))


# ---- search, responses and feeds ----------------------------------------


def _search(spark, folder, as_of=DEFAULT_AS_OF, days_back=7):
    return search_articles(_t(spark, folder, "articles"), _t(spark, folder, "hazard_terms"),
                           as_of, days_back)


def run_search_articles(spark: SparkSession, folder: str) -> DataFrame:
    """English corpus articles of the seven-day search window, one row per keyword they mention."""
    return distinct_tagged(_search(spark, folder)).select(
        "article_id", "disaster_type", "keyword_rank", "url", "publishedAt"
    )


def run_latest_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest search results per keyword, ranked, as one result page of a search service."""
    return latest_per_keyword(_search(spark, folder), 100).select(
        "disaster_type", "rank", "article_id", "publishedAt"
    )


def run_unpack_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Article elements of successful landed search responses, tagged with the searched keyword."""
    return unpack_responses(_t(spark, folder, "search_responses"), _t(spark, folder, "hazard_terms")).select(
        "response_id", "position", "disaster_type", "keyword_rank", "url", "title", "publishedAt"
    )


def run_union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus search results followed by landed response elements, duplicates kept."""
    corpus = distinct_tagged(_search(spark, folder)).select(
        F.lit("corpus").alias("origin"),
        F.col("article_id").alias("item_id"),
        "disaster_type",
        "url",
        "publishedAt",
    )
    responses = G.response_items(
        _t(spark, folder, "search_responses"), _t(spark, folder, "hazard_terms")
    ).select(F.lit("response").alias("origin"), "item_id", "disaster_type", "url", "publishedAt")
    return corpus.unionByName(responses)


def run_response_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched keyword: responses, failures, articles returned, full pages and distinct URLs."""
    return response_error_report(_t(spark, folder, "search_responses"))


def run_process_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Landed response elements turned into located events, before any URL deduplication."""
    return G.process_articles(
        _t(spark, folder, "search_responses"), _t(spark, folder, "hazard_terms"), _t(spark, folder, "gazetteer")
    ).select(
        "response_id", "position", "title", "description", "content", "url", "urlToImage",
        "publishedAt", "source", "disaster_type", "locations",
    )


def run_dedupe_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Within the landed responses, the first located element per URL in arrival order."""
    processed = G.process_articles(
        _t(spark, folder, "search_responses"), _t(spark, folder, "hazard_terms"), _t(spark, folder, "gazetteer")
    )
    return G.dedupe_by_url(processed).select("url", "response_id", "position", "disaster_type")


# ---- corpus reports ------------------------------------------------------


def run_normalize_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus articles flattened to the stored fields, source reduced to its name."""
    return C.normalize_articles(_t(spark, folder, "articles"))


def run_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus articles whose URL the event store does not hold yet."""
    return C.new_events(_t(spark, folder, "articles"), _events(spark, folder).select("url"))


def run_duplicate_url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus URLs carried by two or more distinct articles, such as syndicated copies."""
    return C.duplicate_url_report(_t(spark, folder, "articles"))


def run_canonical_url_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus URLs equal after dropping a query suffix or trailing slash, with
    how many stored events carry them."""
    return C.canonical_url_groups(_t(spark, folder, "articles"), _events(spark, folder))


def run_late_article_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: articles landing more than two days after publication, which scheduled runs miss."""
    return C.late_article_report(_t(spark, folder, "articles"))


def run_approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: approximate median, 90th and 99th percentile of landing delay."""
    return C.approx_ingest_lag_quantiles(_t(spark, folder, "articles"))


def run_approx_distinct_urls_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: exact article count and estimated distinct URLs."""
    return C.approx_distinct_urls_by_source(_t(spark, folder, "articles"))


def run_keyword_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many articles mention both keywords of each keyword pair."""
    return C.keyword_overlap(_t(spark, folder, "articles"), _t(spark, folder, "hazard_terms"))


READ_EVENTS_COLUMNS = [
    "doc_id", "url", "title", "publishedAt", "source", "disaster_type", "locations",
    "added_to_db", "location_count",
]


def run_read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event collection with its declared schema and location counts."""
    return read_events(spark, table_path(folder, "disaster_events")).select(*READ_EVENTS_COLUMNS)


def located_articles(spark: SparkSession, folder: str) -> DataFrame:
    """(article_id, located) for every distinct corpus article."""
    articles = _t(spark, folder, "articles")
    return P.keep_located(articles, _nested(spark, folder))


def run_rejected_rows(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Skipped articles and events with reasons, written to a quarantine table
    (a fresh shared folder when none is given) and read back; no row fails
    the job."""
    rejected = C.rejected_rows(
        _t(spark, folder, "articles"), located_articles(spark, folder), _events(spark, folder)
    )
    target = quarantine_path or new_work_path(spark, "quarantine")
    write_quarantine(rejected, target)
    return spark.read.schema(rejected.schema).parquet(target)


# ---- subscribers ---------------------------------------------------------


def _subscribers(spark, folder):
    accepted, _ = S.load_subscribers(_t(spark, folder, "signups"))
    return accepted


def run_load_subscribers(
    spark: SparkSession,
    folder: str,
    subscriber_path: str | None = None,
    rejected_path: str | None = None,
) -> DataFrame:
    """Register sign-ups: append accepted users to the subscriber table, write
    rejected requests with their reason, and read the subscriber table back.
    Folders default to fresh shared folders."""
    target = subscriber_path or new_work_path(spark, "subscribers")
    registered = spark.read.schema(SUBSCRIBERS).parquet(target) if path_exists(spark, target) else None
    accepted, rejected = S.load_subscribers(_t(spark, folder, "signups"), registered)
    accepted = accepted.checkpoint()
    rejected.write.mode("overwrite").parquet(rejected_path or new_work_path(spark, "rejected-signups"))
    accepted.write.mode("append").parquet(target)
    return spark.read.schema(SUBSCRIBERS).parquet(target)


def username_request(signups: DataFrame) -> DataFrame:
    """The sample look-up request: usernames of sign-ups with an even request_id."""
    return signups.where(F.col("request_id") % 2 == 0).select("username")


def run_lookup_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Registered users looked up by name (the names of even request ids), defaults filled in."""
    signups = _t(spark, folder, "signups")
    return S.lookup_subscribers(_subscribers(spark, folder), username_request(signups))


def _cleaned(spark, folder):
    return S.normalize_preferences(_t(spark, folder, "alert_prefs"), _t(spark, folder, "hazard_terms"))


def run_normalize_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert-settings form cleaned: known types in keyword order, tidy regions, a valid method."""
    return _cleaned(spark, folder)


def _settings(spark, folder):
    return S.save_alert_preferences(_cleaned(spark, folder), _subscribers(spark, folder))


def run_save_alert_preferences(
    spark: SparkSession, folder: str, subscriber_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Merge each subscriber's latest cleaned settings into the subscriber table.

    The table is read from ``subscriber_path`` (the accepted sign-ups when none
    is given), and its next version is written to ``output_path``, a new folder
    (a fresh shared one when none is given). Merging the same forms again gives
    the same rows. Returns the settings in the written table."""
    table = _subscribers(spark, folder)
    if subscriber_path:
        table = spark.read.schema(SUBSCRIBER_SETTINGS).parquet(subscriber_path)
    merged = S.merge_alert_preferences(_cleaned(spark, folder), table)
    target = output_path or new_work_path(spark, "subscribers")
    merged.write.parquet(target)
    return spark.read.schema(SUBSCRIBER_SETTINGS).parquet(target).select(*S.SETTINGS_COLUMNS)


def run_match_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber and stored event pairs matching a chosen type and region."""
    return S.match_alerts(_settings(spark, folder), _events(spark, folder))


def run_alert_deliveries(
    spark: SparkSession, folder: str, log_path: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Alert messages for matches not delivered yet, appended to the delivery
    log (a fresh shared folder when none is given) so a rerun sends nothing
    twice. Returns the messages of this run, kept as a table in a fresh shared folder."""
    target = log_path or new_work_path(spark, "alert-deliveries")
    delivered = spark.read.parquet(target) if path_exists(spark, target) else None
    events = _events(spark, folder)
    outbox = new_work_path(spark, "alert-messages")
    pending = S.alert_messages(_settings(spark, folder), events, delivered)
    pending.write.parquet(outbox)
    messages = spark.read.schema(pending.schema).parquet(outbox)
    messages.select("username", "doc_id", "notification_method", utc_literal(as_of).alias("delivered_at")).write.mode(
        "append"
    ).parquet(target)
    return messages


def run_subscriber_alert_digest(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per subscriber: matching events of the week before the reporting instant, and the latest."""
    settings = _settings(spark, folder)
    return S.subscriber_alert_digest(settings, _events(spark, folder), as_of)


def run_subscribers_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers per followed hazard type and delivery method."""
    return S.subscribers_by_type(_settings(spark, folder), _t(spark, folder, "hazard_terms"))


# ---- ingest jobs that write ----------------------------------------------
#
# Each job writes below the folders it is given; when none is given, it takes
# a fresh folder below the session's shared checkpoint folder.


def _ingest_inputs(spark, folder):
    return (
        _t(spark, folder, "articles"),
        _t(spark, folder, "hazard_terms"),
        _t(spark, folder, "gazetteer"),
    )


def event_store(spark: SparkSession, folder: str, store_path: str | None = None) -> EventStore:
    """An event store at ``store_path`` (a fresh shared folder when None) whose
    read-only snapshot is the folder's exported events."""
    path = store_path or new_work_path(spark, "event-store")
    return EventStore(spark, path, base=table_path(folder, "disaster_events"))


def ingest_corpus_run(
    spark: SparkSession, folder: str, store_path: str | None = None,
    quarantine_path: str | None = None, as_of: datetime = DEFAULT_AS_OF, days_back: int = 2,
    metrics_path: str | None = None,
) -> G.IngestResult:
    """One scheduled corpus run (look-back ``days_back``, 100 per keyword)."""
    articles, terms, gazetteer = _ingest_inputs(spark, folder)
    store = event_store(spark, folder, store_path)
    quarantine = quarantine_path or new_work_path(spark, "quarantine")
    return G.ingest_corpus_batch(articles, terms, gazetteer, store, as_of, days_back, 100,
                                 quarantine_path=quarantine,
                                 metrics_path=metrics_path or new_work_path(spark, "run-metrics"))


def run_ingest_corpus_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored by one scheduled corpus run at the default instant."""
    return ingest_corpus_run(spark, folder).events


def run_ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword found, located and added counts of one scheduled run, plus
    a total row with a null type."""
    return ingest_corpus_run(spark, folder).metrics.select(
        "disaster_type", "found", "located", "added"
    )


def backfill_run(
    spark: SparkSession, folder: str, store_path: str | None = None,
    quarantine_path: str | None = None, as_of: datetime = DEFAULT_AS_OF,
) -> G.IngestResult:
    articles, terms, gazetteer = _ingest_inputs(spark, folder)
    store = event_store(spark, folder, store_path)
    quarantine = quarantine_path or new_work_path(spark, "quarantine")
    return G.backfill_corpus(articles, terms, gazetteer, store, as_of, quarantine_path=quarantine)


def marked_mentions(annotations: DataFrame) -> DataFrame:
    """(article_id, name) of the places that readers marked in articles."""
    marked = annotations.select("article_id", F.explode("spans").alias("span")).where(F.col("span.label").isin(*P.PLACE_LABELS))
    return marked.select("article_id", F.col("span.text").alias("name"))


def run_ingest_supplied_mentions(
    spark: SparkSession, folder: str, mentions: DataFrame | None = None, store_path: str | None = None,
    quarantine_path: str | None = None, as_of: datetime = LABELLED_AS_OF,
) -> DataFrame:
    """Events stored by the backfill when the places come from the caller's own recogniser,
    as rows (article_id, name); by default, the places that readers marked."""
    if mentions is None:
        mentions = marked_mentions(_t(spark, folder, "entity_annotations"))
    return G.backfill_corpus(
        *_ingest_inputs(spark, folder), event_store(spark, folder, store_path), as_of,
        quarantine_path=quarantine_path or new_work_path(spark, "quarantine"), mentions=mentions,
    ).events


def run_refresh_event_locations(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """A new version of the event table with places found anew, and what changed in each event."""
    return refresh_event_locations(
        _events(spark, folder), _t(spark, folder, "gazetteer"), output_path or new_work_path(spark, "events-refreshed")
    )


def run_backfill_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored by processing the whole English corpus at once."""
    return backfill_run(spark, folder).events


def responses_run(
    spark: SparkSession, folder: str, store_path: str | None = None,
    quarantine_path: str | None = None, as_of: datetime = DEFAULT_AS_OF,
) -> G.IngestResult:
    store = event_store(spark, folder, store_path)
    quarantine = quarantine_path or new_work_path(spark, "quarantine")
    return G.ingest_responses_batch(
        _t(spark, folder, "search_responses"), _t(spark, folder, "hazard_terms"),
        _t(spark, folder, "gazetteer"), store, as_of, quarantine_path=quarantine,
    )


def run_ingest_responses_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored from the landed search responses."""
    return responses_run(spark, folder).events


def run_event_store_versions(
    spark: SparkSession, folder: str, store_path: str | None = None, quarantine_path: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Landed responses loaded day by day, each day one version of the event store: all
    versions with their counts."""
    return load_responses_by_day(
        _t(spark, folder, "search_responses"), _t(spark, folder, "hazard_terms"), _t(spark, folder, "gazetteer"),
        event_store(spark, folder, store_path), as_of, quarantine_path or new_work_path(spark, "quarantine"),
    )


def run_compact_event_store(
    spark: SparkSession, folder: str, output_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """A new version of the event table with one event per URL, stored by month in few files."""
    return compact_events(
        _events(spark, folder), output_path or new_work_path(spark, "events-by-month"), quarantine_path or new_work_path(spark, "repeated-events")
    )


def scheduled_series_run(spark: SparkSession, folder: str, store_path: str | None = None,
                         first_day: date = SERIES_FIRST_DAY, last_day: date = SERIES_LAST_DAY,
                         metrics_path: str | None = None):
    """Daily runs from ``first_day`` to ``last_day``: (events, metrics per run)."""
    articles, terms, gazetteer = _ingest_inputs(spark, folder)
    store = event_store(spark, folder, store_path)
    return G.scheduled_ingest_series(articles, terms, gazetteer, store, first_day, last_day,
                                     metrics_path=metrics_path or new_work_path(spark, "run-metrics"))


def run_scheduled_ingest_series(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored by the daily runs over the whole span, with the storing
    run's instant as added_to_db."""
    events, _ = scheduled_series_run(spark, folder)
    return events.drop("batch_id")


def run_replay_ingest_batch(spark: SparkSession, folder: str, store_path: str | None = None,
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Runs one scheduled batch twice into one store: the second run adds nothing."""
    articles, terms, gazetteer = _ingest_inputs(spark, folder)
    store = event_store(spark, folder, store_path)
    return G.replay_ingest_batch(articles, terms, gazetteer, store, as_of)


def run_append_events(spark: SparkSession, folder: str, store_path: str | None = None,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the backfill's events to a store holding the exported events and
    read the whole store back, old rows marked 'old' with their doc_id and new
    rows 'new' with their article_id."""
    store = event_store(spark, folder, store_path)
    result = backfill_run(spark, folder, store.path, as_of=as_of)
    stored = store.read()
    is_new = F.col("batch_id") == F.lit(result.batch_id)
    return stored.select(
        F.when(is_new, F.lit("new")).otherwise(F.lit("old")).alias("origin"),
        "url",
        F.when(is_new, F.col("article_id").cast("string")).otherwise(F.col("doc_id")).alias("doc_or_article"),
        "disaster_type",
        "added_to_db",
    )


# Column order of the exported events when read back.
EXPORT_COLUMNS = [
    "doc_id", "url", "title", "description", "content", "urlToImage", "publishedAt", "source",
    "disaster_type", "locations", "added_to_db",
]


def run_write_json(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Export stored events as JSON Lines (nulls kept) and read them back."""
    from hazardgeo import schemas

    target = output_path or new_work_path(spark, "events-json")
    write_json_lines(_events(spark, folder).select(*[f.name for f in schemas.EVENTS.fields]), target)
    return read_json_lines(spark, target, schemas.EVENTS).select(*EXPORT_COLUMNS)


def run_export_raw_news(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write the tagged raw articles of successful searches as JSON Lines with
    nulls kept, and read the file back with the same schema."""
    target = output_path or new_work_path(spark, "raw-news")
    raw = raw_news(_t(spark, folder, "search_responses"))
    write_json_lines(raw, target)
    return read_json_lines(spark, target, RAW_NEWS)
