"""Find secrets in all versions of all texts, scanning each distinct text once.

A text is addressed by its content (SHA-256), as a blob. The ledger, a table, notes which
blobs were scanned under which version of the rules, with what was found. A scan reads
only blobs that the ledger lacks for the current version, one row of each, appends its
findings, and joins all findings back to every row that holds the blob.

Findings are spans ``kind:start:end`` in code points, end excluded, by start and then by
the order of ``RULES``. A null text is scanned as an empty one, which holds no secret;
repeated rows get the same findings; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.session import new_work_path
from hazardgeo.sources.events import path_exists
from hazardgeo.sources.tables import read_table

RULES_VERSION = 1

# Kind, pattern, the group whose length counts, and its least length. Matches are taken
# from left to right without overlap; the short ones are dropped afterwards.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # Runs of hexadecimal digits are maximal, so short ones can be skipped at once.
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = tuple(kind for kind, *_ in RULES)
FINDINGS_SCHEMA = "blob string, rules_version int, spans array<string>"


def find_secrets(text: str) -> list[str]:
    """All spans of one text."""
    found = []
    for order, (_, pattern, group, least) in enumerate(RULES):
        found += [(m.start(), order, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [f"{KINDS[order]}:{start}:{end}" for start, order, end in sorted(found)]


def scan_batches(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        spans = [find_secrets(text.as_py()) for text in batch.column(1)]
        versions = pa.array([RULES_VERSION] * len(batch), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), versions, pa.array(spans, pa.list_(pa.string()))], names=["blob", "rules_version", "spans"]
        )


def text_of(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def scan_unseen(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Scan the texts the ledger lacks, add them to it, and return the whole ledger."""
    spark = docs.sparkSession
    ledger = spark.read.schema(FINDINGS_SCHEMA).parquet(ledger_path) if path_exists(spark, ledger_path) else None
    text = text_of(docs)
    # The row that is scanned is picked by narrow columns; copies of its text stay where they are.
    rows = docs.select(F.sha2(text, 256).alias("blob"), F.xxhash64(docs["doc_id"], text).alias("row_key"), text.alias("text"))
    unseen = rows.groupBy("blob").agg(F.min("row_key").alias("row_key"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules_version") == RULES_VERSION), "blob", "left_anti")
    chosen = rows.select("row_key", "text").join(unseen, "row_key").select("blob", "text")
    chosen.mapInArrow(scan_batches, FINDINGS_SCHEMA).write.mode("append").parquet(ledger_path)
    return spark.read.schema(FINDINGS_SCHEMA).parquet(ledger_path)


def scan_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with ``secret_spans``, an array, empty if none; a column
    of that name is replaced.

    Without a ledger path a new ledger is begun in the shared working folder.
    """
    ledger = scan_unseen(docs, ledger_path or new_work_path(docs.sparkSession, "secret-ledger"))
    found = (
        ledger.where((F.col("rules_version") == RULES_VERSION) & (F.size("spans") > 0))
        .select(F.col("blob").alias("secret_blob"), F.col("spans").alias("secret_spans")).dropDuplicates(["secret_blob"])
    )
    # The digest is a column before the join, so that the text itself only moves where it is asked for.
    # The caller's columns travel under names of their own, which can't clash with these.
    kept = docs.select(F.sha2(text_of(docs), 256).alias("secret_blob"), *[docs[name].alias(f"row {name}") for name in docs.columns])
    joined = kept.join(found, "secret_blob", "left")
    spans = F.coalesce("secret_spans", F.array().cast("array<string>")).alias("secret_spans")
    return joined.select(*[F.col(f"`row {name}`").alias(name) for name in docs.columns if name != "secret_spans"], spans)


def mask_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``docs`` with ``<kind>`` in place of each secret in ``text``; overlapping ones become one."""
    # All columns but the text are packed, so that one named like the findings survives.
    packed = docs.select("doc_id", "text", F.struct(*[docs[name] for name in docs.columns if name != "text"]).alias("row"))
    found = scan_secrets(packed, ledger_path)
    parts = F.transform("secret_spans", lambda span: F.split(span, ":"))
    spans = F.transform(parts, lambda p: F.struct(p[0].alias("kind"), p[1].cast("int").alias("start"), p[2].cast("int").alias("end")))
    # Walk the spans with the text so far and the place it reaches; the rest follows at the end.
    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def take(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        masked = F.concat(done["text"], gap, F.lit("<"), span["kind"], F.lit(">"))
        text = F.when(span["start"] >= done["at"], masked).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text")))
    text = F.when(F.size("secret_spans") > 0, F.aggregate(spans, begun, take, rest)).otherwise(F.col("text"))
    return found.select(*[text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns])


def span_count(kind: str) -> Column:
    return F.size(F.filter("secret_spans", lambda span: span.startswith(f"{kind}:"))).cast("long")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each of the folder's documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.array_join("secret_spans", ",")
    counts = [span_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return scan_secrets(docs).select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
