"""The event store: a read-only snapshot of earlier events plus committed batches.

A run first writes its events to a folder of its own, ``events/commit=<id>/batch_id=<n>``,
which no reader looks at. Then one small file, ``_commits/<version>.json``, names the folder
and so makes all of it visible at once: readers never see part of a run, and a run that broke
off leaves nothing behind but an unread folder. Versions count from 1; version 0 is the base
table alone, an exported event collection that is read but never written. Every version stays
readable, since files are only added.

A commit names the batch ids it covers, also those without an event, so that no other run
takes them. Committing a batch again puts the new try in place of the earlier one; other
batches are never touched.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardgeo import schemas
from hazardgeo.functions.display import location_count

# Batch ids that each stream has to itself; ids below belong to batch runs.
STREAM_IDS = 1 << 40

# Hash ranges of the URL index, and how many commits may wait until they are indexed.
URL_RANGES = 256
UNINDEXED_COMMITS = 50

EVENT_COLUMNS = [f.name for f in schemas.EVENTS.fields]
STORE_COLUMNS = [f.name for f in schemas.STORE.fields]
URL_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("commit", T.StringType())
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan an exported event collection with its declared schema.

    A location that does not exist reads as an empty table with the same columns.
    Adds location_count (0 when locations is null).
    """
    if path_exists(spark, path):
        df = spark.read.schema(schemas.EVENTS).parquet(path)
    else:
        df = empty_frame(spark, schemas.EVENTS)
    return df.withColumn("location_count", location_count(F.col("locations")))


def url_range(url: Column) -> Column:
    """The range of the URL index that a URL, or null, falls in."""
    return F.pmod(F.xxhash64(url), F.lit(URL_RANGES)).cast("int")


class Commit(NamedTuple):
    """One version of the store: the folder it added and the batch ids it covers."""

    version: int
    folder: str | None
    first_batch: int
    last_batch: int
    key: str | None
    info: dict


class EventStore:
    """An append-only event table keyed by URL."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self._read_commits: dict[str, Commit] = {}

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        """All commits, by version. Files already read are not read again."""
        folder, files = self._file_system(f"{self.path}/_commits")
        if not files.exists(folder):
            return []
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        for name in names:
            if name.endswith(".json") and name not in self._read_commits:
                self._read_commits[name] = Commit(**self._read_note(f"{self.path}/_commits/{name}"))
        return sorted((self._read_commits[name] for name in names if name in self._read_commits), key=lambda c: c.version)

    def _read_note(self, path: str) -> dict:
        note, files = self._file_system(path)
        stream = files.open(note)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _write_note(self, folder: str, name: str, content: dict) -> bool:
        """Write a small file aside and rename it; False if the name was taken."""
        draft, files = self._file_system(f"{folder}/.{uuid.uuid4()}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        target = self._file_system(f"{folder}/{name}")[0]
        return not files.exists(target) and files.rename(draft, target)

    def publish(self, folder: str | None, first_batch: int, last_batch: int, key: str | None = None, info: dict | None = None) -> int:
        """Make a written folder part of the store as its next version, which is returned.
        Without a folder the version adds no event. ``key`` and ``info`` are kept with it.

        The version's file is written aside and then renamed, which fails if another run
        took the version first; the next one is tried then.
        """
        version = max((commit.version for commit in self.commits()), default=0)
        while True:
            version += 1
            commit = Commit(version, folder, int(first_batch), int(last_batch), key, info or {})
            if self._write_note(f"{self.path}/_commits", f"{version:09}.json", commit._asdict()):
                return version

    def _live(self, version: int | None) -> tuple[list[Commit], Column]:
        """The commits of a version that no later try replaced, and which of their rows count."""
        latest = {(c.first_batch, c.last_batch): c for c in self.commits() if version is None or c.version <= version}
        commits, live = sorted(latest.values(), key=lambda c: c.version), F.lit(True)
        # A series that was later replaced in part keeps the rest.
        for old in (c for c in commits if c.first_batch < c.last_batch):
            for new in (c for c in commits if c.version > old.version):
                if new.first_batch <= old.last_batch and old.first_batch <= new.last_batch:
                    live &= ~((F.col("commit") == old.folder) & F.col("batch_id").between(new.first_batch, new.last_batch))
        return [c for c in commits if c.folder], live

    def read(self, exclude_batch: int | None = None, version: int | None = None) -> DataFrame:
        """All events of the latest or a given version (STORE schema); base rows carry batch_id -1."""
        return self._rows(None if exclude_batch is None else (exclude_batch, exclude_batch), version)

    def _rows(self, exclude: tuple[int, int] | None, version: int | None = None) -> DataFrame:
        out = empty_frame(self.spark, schemas.STORE)
        if self.base is not None and path_exists(self.spark, self.base):
            base = self.spark.read.schema(schemas.EVENTS).parquet(self.base)
            out = base.select(*EVENT_COLUMNS, F.lit(None).cast("long").alias("article_id"), F.lit(-1).cast("long").alias("batch_id"))
        commits, live = self._live(version)
        if commits:
            appended = self._committed(commits).where(live)
            if exclude is not None:
                appended = appended.where(~F.col("batch_id").between(*exclude))
            out = out.unionByName(appended.select(*STORE_COLUMNS))
        return out

    def _committed(self, commits: list[Commit]) -> DataFrame:
        # Several commits can share a written folder, each with one of its batches.
        folders = [
            f"{self.path}/events/commit={c.folder}" + (f"/batch_id={c.first_batch}" if c.first_batch == c.last_batch else "")
            for c in commits
        ]
        schema = T.StructType([*schemas.STORE.fields, T.StructField("commit", T.StringType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/events").parquet(*folders)

    def urls(self, exclude_batch: int | None = None, exclude_to: int | None = None) -> DataFrame:
        """Stored URLs, null included; a URL stored twice appears twice. Left
        unaggregated so a check against a few URLs only scans the column. A run leaves out
        its own batches, from ``exclude_batch`` to ``exclude_to``: they are written anew."""
        if exclude_batch is None:
            return self._rows(None).select("url")
        return self._rows((exclude_batch, exclude_batch if exclude_to is None else exclude_to)).select("url")

    def _url_index(self) -> list[dict]:
        """The parts of the URL index, by version: each says up to which version it reaches."""
        folder, files = self._file_system(f"{self.path}/_urls")
        if not files.exists(folder):
            return []
        names = sorted(entry.getPath().getName() for entry in files.listStatus(folder))
        return [self._read_note(f"{self.path}/_urls/{name}") for name in names if name.endswith(".json")]

    def index_urls(self, waiting: int = UNINDEXED_COMMITS) -> None:
        """Add the URLs of commits that the index lacks, once more than ``waiting`` of them wait.

        The first call indexes everything, base table included. If two runs do it at once,
        the part of one is used and the other's never read."""
        parts = self._url_index()
        reached = parts[-1]["version"] if parts else -1
        fresh = [c for c in self.commits() if c.version > reached]
        if parts and len(fresh) <= waiting:
            return
        folder = uuid.uuid4().hex
        urls = empty_frame(self.spark, URL_SCHEMA)
        if not parts and self.base is not None and path_exists(self.spark, self.base):
            base = self.spark.read.schema(schemas.EVENTS).parquet(self.base)
            urls = base.select("url", F.lit(-1).cast("long").alias("batch_id"), F.lit(None).cast("string").alias("commit"))
        written = [c for c in fresh if c.folder]
        if written:
            urls = urls.unionByName(self._committed(written).select("url", "batch_id", "commit"))
        # The repeated rows of one URL are dropped first, so no range grows hot with them.
        ranged = urls.distinct().withColumn("url_range", url_range(F.col("url")))
        ranged.repartition("url_range").write.partitionBy("url_range").parquet(f"{self.path}/_urls/part={folder}")
        # Named after the version it continues from: only one part can follow another.
        version = max((c.version for c in fresh), default=0)
        self._write_note(f"{self.path}/_urls", f"{reached + 1:09}.json", {"version": version, "folder": folder})

    def urls_among(self, candidates: DataFrame, exclude_batch: int | None = None) -> DataFrame:
        """Stored URLs that can be equal to one of ``candidates`` (column url), and some others.

        Of the URL index only the candidates' hash ranges are read."""
        parts = self._url_index()
        if not parts:
            return self.urls(exclude_batch)
        # At most URL_RANGES small numbers.
        ranges = [row[0] for row in candidates.select(url_range(F.col("url"))).distinct().collect()]
        commits, live = self._live(None)
        if exclude_batch is not None:
            live &= F.col("batch_id") != exclude_batch
        kept = {(c.folder, c.first_batch, c.last_batch) for c in commits}
        for folder, first, last in {(c.folder, c.first_batch, c.last_batch) for c in self.commits() if c.folder} - kept:
            live &= ~((F.col("commit") == folder) & F.col("batch_id").between(first, last))
        schema = T.StructType([*URL_SCHEMA.fields, T.StructField("url_range", T.IntegerType())])
        indexed = empty_frame(self.spark, schema)
        for part in parts:
            indexed = indexed.unionByName(self.spark.read.schema(schema).parquet(f"{self.path}/_urls/part={part['folder']}"))
        known = indexed.where(F.col("url_range").isin(ranges) & (F.col("commit").isNull() | live)).select("url")
        later = [c for c in commits if c.version > parts[-1]["version"]]
        return known.unionByName(self._committed(later).where(live).select("url")) if later else known

    def batch(self, batch_id: int, last_batch: int | None = None) -> DataFrame:
        """Events appended by one batch, or by those up to ``last_batch``."""
        last_batch = batch_id if last_batch is None else last_batch
        commits, live = self._live(None)
        covering = [c for c in commits if c.first_batch <= last_batch and batch_id <= c.last_batch]
        if not covering:
            return empty_frame(self.spark, schemas.STORE)
        return self._committed(covering).where(live & F.col("batch_id").between(batch_id, last_batch)).select(*STORE_COLUMNS)

    def next_batch_id(self) -> int:
        """One more than the largest id that a batch run covers (0 for an empty store).

        Streams number their batches from ``STREAM_IDS`` up and are left out.
        """
        return max((c.last_batch for c in self.commits() if c.last_batch < STREAM_IDS), default=-1) + 1

    def new_stream_base(self) -> int:
        """The first of ``STREAM_IDS`` batch ids that no other stream uses."""
        used = {c.last_batch // STREAM_IDS for c in self.commits()}
        while (stream := 1 + uuid.uuid4().int % (1 << 20)) in used:
            continue
        return stream * STREAM_IDS

    def append(self, events: DataFrame, batch_id: int, count: bool = True) -> int | None:
        """Commit one batch of new events (STORE columns) and return how many
        (read back from the written folder; None when ``count`` is False).

        A replay takes the place of the batch's earlier try, so it is idempotent.
        """
        folder = uuid.uuid4().hex
        events.select(*[c for c in STORE_COLUMNS if c != "batch_id"]).write.parquet(
            f"{self.path}/events/commit={folder}/batch_id={int(batch_id)}"
        )
        self.publish(folder, batch_id, batch_id)
        return self.batch(batch_id).count() if count else None

    def stage(self, events: DataFrame) -> str:
        """Write the events of several batches (with batch_id), unseen until published.

        Rows are clustered by batch, so that each gets files from one task instead of one
        from every task."""
        folder = uuid.uuid4().hex
        target = f"{self.path}/events/commit={folder}"
        events.select(*STORE_COLUMNS).repartition("batch_id").write.partitionBy("batch_id").parquet(target)
        return folder

    def staged_counts(self, folder: str) -> dict[int, int]:
        """Events by batch in a folder that ``stage`` wrote."""
        rows = self.spark.read.schema(schemas.STORE).parquet(f"{self.path}/events/commit={folder}")
        return {row["batch_id"]: row["count"] for row in rows.groupBy("batch_id").count().collect()}

    def append_partitioned(self, events: DataFrame, first_batch: int, last_batch: int) -> None:
        """Commit several batches at once; ``events`` carries batch_id. All ids from
        ``first_batch`` to ``last_batch`` are taken, also those without an event."""
        self.publish(self.stage(events), first_batch, last_batch)


def stamp_events(
    events: DataFrame, instant: Column, id_column: str = "article_id", origin: int = 0
) -> DataFrame:
    """Store rows for new events: insert-time text and a 24-hex-digit doc_id.

    ``instant`` is the insert time (a timestamp column or literal). doc_id is the
    insert second (8 hex digits) followed by the item id (16 hex digits), so ids
    sort in insertion order across batches. The first of the 16 digits is the
    ``origin``, so articles and response items never share an id. added_to_db is written
    yyyy-MM-ddTHH:mm:ss.SSSSSS in UTC, like the exported collection.
    """
    doc_id = F.lower(
        F.concat(
            F.lpad(F.hex(F.unix_seconds(instant)), 8, "0"),
            F.lit(f"{origin:x}"),
            F.lpad(F.hex(F.col(id_column).cast("long")), 15, "0"),
        )
    )
    return events.withColumn("doc_id", doc_id).withColumn(
        "added_to_db", F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )


def write_quarantine(rejected: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rejected rows (origin, item, reason) to a quarantine table folder."""
    target = path if batch_id is None else f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    rejected.select("origin", "item", "reason").write.mode("overwrite").parquet(target)


# ---- the same results in SQL (DuckDB) over disaster_events ----------------------------

READ_EVENTS_SQL = """
SELECT doc_id, url, title, publishedAt, source, disaster_type, locations, added_to_db,
       CAST(coalesce(len(locations), 0) AS BIGINT) AS location_count
FROM disaster_events
"""

WRITE_JSON_SQL = """
SELECT doc_id, url, title, description, content, urlToImage, publishedAt, source, disaster_type,
       locations, added_to_db
FROM disaster_events
"""
