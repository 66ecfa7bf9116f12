"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Each batch of changes (new, revised and deleted documents) becomes signed counts: what a
document adds now less what it added before. Deltas lie in one folder per batch and
version, and totals are plain sums. The last batch replaces itself when it is committed
again; an earlier one is left as it is, since later ones build on it.

Texts are only read when they change. In a batch, an id's last row by ``revision`` (0
where the column is missing) counts, and of equal ones the longest text. A null id can't
be revised or deleted: all its rows of a batch add up and stay. A null or empty text has
no tokens but counts as a document; null sources and languages form groups of their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.session import new_work_path
from hazardgeo.sources.events import path_exists
from hazardgeo.sources.tables import read_table

# How the tokenizer's rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DELTA_SCHEMA = "doc_id long, source string, lang string, n_docs long, n_tokens long, place long, batch string, version string"


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def with_token_counts(texts: DataFrame, rank_file: str) -> DataFrame:
    """``texts`` with ``n_tokens`` in place of its last column, the text."""

    def count(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(rank_file)
        for batch in record_batches:
            counts = [len(tokens.encode_ordinary(text.as_py() or "")) for text in batch.columns[-1]]
            names = [*batch.schema.names[:-1], "n_tokens"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=names)

    return texts.mapInArrow(count, texts.drop(texts.columns[-1]).schema.add("n_tokens", "long"))


def summed(counts: DataFrame, by: list[str]) -> DataFrame:
    """Sums of signed counts, without groups that add up to nothing."""
    sums = counts.groupBy(*by).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs != 0 or n_tokens != 0")


class TokenTotals:
    """A folder of deltas for one tokenizer version."""

    def __init__(self, spark: SparkSession, path: str, rank_file: str):
        self.spark, self.path, self.rank_file = spark, path, rank_file
        self.version = os.path.basename(rank_file)

    def deltas(self) -> DataFrame:
        """All deltas of this version."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], DELTA_SCHEMA)
        return self.spark.read.schema(DELTA_SCHEMA).parquet(self.path).where(F.col("version") == self.version)

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add changes (doc_id, source, lang, text and, if wanted, deleted and revision).

        New batches are committed in order. Any batch may be committed again at any time.
        """
        places = {row.batch: row.place or 0 for row in self.deltas().groupBy("batch").agg(F.max("place").alias("place")).collect()}
        latest = max(places.values(), default=0)
        place = places.get(batch, latest + 1)
        if place < latest:
            return
        deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        revision = F.col("revision").cast("long") if "revision" in changes.columns else F.lit(0)
        rows = with_token_counts(
            changes.select(
                F.col("doc_id").cast("long").alias("doc_id"), revision.alias("revision"), "source", "lang",
                F.when(deleted, 0).otherwise(1).cast("long").alias("n_docs"), F.when(~deleted, F.col("text")).alias("text"),
            ),
            self.rank_file,
        )
        last = F.max(F.struct("revision", "n_tokens", "n_docs", "source", "lang")).alias("last")
        now = rows.where("doc_id is not null").groupBy("doc_id").agg(last).select("doc_id", "last.*").drop("revision")
        before = (
            self.deltas().where((F.col("batch") != batch) & F.col("doc_id").isNotNull())
            .join(now.select("doc_id"), "doc_id", "left_semi")
            .withColumns({"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")})
        )
        unnamed = rows.where("doc_id is null")
        columns = ["doc_id", "source", "lang", "n_docs", "n_tokens"]
        signed = now.select(columns).union(before.select(columns)).union(unnamed.select(columns))
        changed = summed(signed, ["doc_id", "source", "lang"])
        # A row that counts nothing, so that a batch without any change is known as committed too.
        mark = self.spark.range(1).select(
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("lang"),
            F.lit(0).cast("long").alias("n_docs"), F.lit(0).cast("long").alias("n_tokens"),
        )
        labelled = changed.select(columns).union(mark).withColumns({"place": F.lit(place).cast("long"), "batch": F.lit(batch), "version": F.lit(self.version)})
        writer = labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("version", "batch").parquet(self.path)

    def totals(self) -> DataFrame:
        """``source, lang, version, n_docs, n_tokens`` over all batches."""
        return summed(self.deltas(), ["source", "lang", "version"])


def token_totals_report(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token totals of the folder's documents, after revisions, deletions and repeated batches.

    A tenth of the documents first arrives with half its text and is revised; another tenth
    is deleted and comes back. The totals are those of the documents as they are.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = TokenTotals(spark, new_work_path(spark, "token-totals"), rank_file)
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    tenth = F.pmod(F.col("doc_id").cast("long"), F.lit(10))
    half = F.expr("left(text, char_length(text) div 2)")
    arrived = docs.withColumn("text", F.when(tenth == 1, half).otherwise(F.col("text")))
    changed = docs.where(tenth.isin(1, 2)).withColumn("deleted", tenth == 2)
    batches = {"arrived": arrived, "changed": changed, "restored": docs.where(tenth == 2)}
    for batch in [*batches, "arrived", "changed"]:
        store.commit(batch, batches[batch])
    return store.totals()
