"""Continuous ingest of newly landed corpus files with Structured Streaming.

A file stream over the landing folder (declared schema, oldest files first)
feeds ``foreachBatch``. Each micro-batch runs the batch chain - tag English
articles, locate places, choose the first row per URL by landing time, keyword
rank and article id, drop URLs already stored - and appends the result to the
event store as batch ``batch_base + epoch``. URL uniqueness holds forever, so
no watermark can bound it: the event store itself is the state, anti-joined in
every micro-batch, and late articles are accepted whenever they land.

Restarts resume from the checkpoint. A replayed epoch keeps its batch id and
overwrites its own store folder, and its URL check reads the store without
that folder, so replays add nothing. Per-batch logs (tagged articles, type
counts and one metrics row per micro-batch) are written the same way and
summed at read time. The URL check reads only the hash ranges of the store's URL
index that the micro-batch's URLs fall in, and broadcasts those URLs when they
are proven few, so stored URLs are scanned, not shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo import schemas
from hazardgeo.functions.text import ticker_label
from hazardgeo.operators.monitor import combine_single_rows
from hazardgeo.plans.ingest import (
    english,
    exclude_stored,
    first_per_url,
    flatten_event,
    with_places,
    with_texts,
)
from hazardgeo.sources.corpus import mentioning, search_articles
from hazardgeo.sources.events import STREAM_IDS, EventStore, path_exists, stamp_events
from hazardgeo.sources.tables import keyword_table

LOG_SCHEMA = "article_id bigint, disaster_type string, keyword_rank bigint, located boolean, collected_at timestamp"
COUNT_SCHEMA = "disaster_type string, event_count bigint"
BATCH_METRICS_SCHEMA = "batch_id bigint, tagged bigint, located bigint, added bigint"
# What choosing events among tagged articles needs; the rest is read again for stored events.
CHOICE_COLUMNS = ["article_id", "url", "source", "collected_at", "keyword_rank", "disaster_type"]
EVENT_COLUMNS = ["url", "article_id", "disaster_type", "title", "publishedAt", "source", "locations"]


class StreamIngest:
    """Incremental, restartable ingest from a landing folder into an event store."""

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        hazard_terms: DataFrame,
        gazetteer: DataFrame,
        store: EventStore,
        work_path: str,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.landing_path = landing_path
        self.hazard_terms = hazard_terms
        self.gazetteer = gazetteer
        self.store = store
        self.work_path = work_path.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    @cached_property
    def batch_base(self) -> int:
        """The stream's first batch id, drawn once and kept beside its checkpoint."""
        path = self._table("batch_base")
        if not path_exists(self.spark, path):
            self.spark.range(1).select(F.lit(self.store.new_stream_base()).alias("batch_base")).write.parquet(path)
        return self.spark.read.parquet(path).first()["batch_base"]

    def _stored(self) -> DataFrame:
        """Events that this stream stored."""
        return self.store.read().where(
            F.col("batch_id").between(self.batch_base, self.batch_base + STREAM_IDS - 1)
        )

    @property
    def checkpoint_path(self) -> str:
        return f"{self.work_path}/checkpoint"

    def _table(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.work_path}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """The work of one micro-batch; safe to run again for the same epoch."""
        batch_id = self.batch_base + int(epoch_id)
        tagged = search_articles(batch, self.hazard_terms, None, None, collected_bound=False)
        texts = mentioning(english(batch), self.hazard_terms)
        working = with_places(tagged.select(*CHOICE_COLUMNS), self.gazetteer, texts=texts).drop("source").checkpoint()
        order = [F.col("collected_at"), F.col("keyword_rank"), F.col("article_id")]
        located = working.where("located")
        winners = first_per_url(located, order)
        new = exclude_stored(winners, self.store.urls_among(located, exclude_batch=batch_id), located)
        rows = stamp_events(flatten_event(with_texts(new, texts)), F.current_timestamp())
        self.store.append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, count=False)
        (
            working.select("article_id", "disaster_type", "keyword_rank", "located", "collected_at")
            .dropDuplicates(["article_id", "disaster_type"])
            .write.mode("overwrite")
            .parquet(self._table("tag_log", batch_id))
        )
        stored = self.store.batch(batch_id)
        (
            stored.groupBy("disaster_type")
            .agg(F.count(F.lit(1)).cast("long").alias("event_count"))
            .write.mode("overwrite")
            .parquet(self._table("type_counts", batch_id))
        )
        seen = working.agg(
            F.countDistinct("article_id").cast("long").alias("tagged"),
            F.countDistinct(F.when(F.col("located"), F.col("article_id"))).cast("long").alias("located"),
        )
        added = stored.agg(F.count(F.lit(1)).cast("long").alias("added"))
        (
            combine_single_rows([seen, added])
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "tagged", "located", "added")
            .write.mode("overwrite")
            .parquet(self._table("batch_metrics", batch_id))
        )

    def run_available(self) -> None:
        """Process every file landed so far, then stop (resumes on the next call)."""
        self.store.index_urls()
        reader = self.spark.readStream.schema(schemas.CORPUS)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        query = (
            reader.parquet(self.landing_path)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self._table(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).select(
            *[c.split(" ")[0] for c in schema.split(", ")]
        )

    def events(self) -> DataFrame:
        """Events stored by the stream, with the winner's landing time and rank."""
        stored = self._stored()
        log = self._read("tag_log", LOG_SCHEMA).dropDuplicates(["article_id", "disaster_type"])
        return stored.join(
            log.select("article_id", "disaster_type", "keyword_rank", "collected_at"),
            ["article_id", "disaster_type"],
            "left",
        )

    def stored_events(self) -> DataFrame:
        """Events stored by the stream: the winner's fields and the insert time."""
        return self._stored().select(
            *EVENT_COLUMNS, F.try_to_timestamp(F.col("added_to_db")).alias("added_to_db")
        )

    def batch_metrics(self) -> DataFrame:
        """One row per micro-batch: distinct tagged and located articles, events added."""
        return self._read("batch_metrics", BATCH_METRICS_SCHEMA)

    def type_counts(self) -> DataFrame:
        """Running count of stored events per type, summed over micro-batches."""
        counts = self._read("type_counts", COUNT_SCHEMA)
        return counts.groupBy("disaster_type").agg(
            F.sum("event_count").cast("long").alias("event_count")
        )

    def metrics(self) -> DataFrame:
        """Per keyword: distinct tagged, located and stored articles over the stream."""
        log = self._read("tag_log", LOG_SCHEMA)
        seen = log.groupBy("disaster_type").agg(
            F.countDistinct("article_id").alias("tagged"),
            F.countDistinct(F.when(F.col("located"), F.col("article_id"))).alias("located"),
        )
        added = self.events().groupBy("disaster_type").agg(F.count(F.lit(1)).alias("added"))
        return (
            keyword_table(self.hazard_terms)
            .join(seen, "disaster_type", "left")
            .join(added, "disaster_type", "left")
            .select(
                "disaster_type",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tagged", "located", "added")],
            )
        )

    def ticker(self, k: int = 10) -> DataFrame:
        """The first ``k`` events the stream stored, as one ticker line.

        Titles are read for these events alone; the others are only put in order."""
        order = ["collected_at", "keyword_rank", "article_id"]
        first = self.events().select("batch_id", "disaster_type", *order).orderBy(*order).limit(k)
        # A batch stores an article once at most.
        titles = self._stored().select("batch_id", "article_id", "title")
        titled = titles.join(F.broadcast(first), ["batch_id", "article_id"])
        items = F.sort_array(
            F.collect_list(
                F.struct(
                    "collected_at",
                    "keyword_rank",
                    "article_id",
                    ticker_label(F.col("disaster_type"), F.col("title")).alias("label"),
                )
            )
        )
        return titled.agg(
            F.array_join(F.transform(items, lambda x: x["label"]), " | ").alias("ticker"),
            F.count(F.lit(1)).cast("long").alias("item_count"),
        )
