"""Clean a corpus for training: each stage reads what the one before it kept.

``run`` writes every stage's result to the shared working folder and starts the next one
from there, so a lost executor costs one stage's work at most. All stages but the last
return the columns of ``documents``. Rows that a stage doesn't object to pass unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.llm import decontaminate, near_dedup, piece_codec, secret_scan, toxicity
from hazardgeo.llm.working_tables import stored
from hazardgeo.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below the toxicity threshold, by a model fitted to the folder's labels.

    All documents stay when there is nothing to learn from."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    if not len(model.features):
        return docs
    # Longer than any column's name, so it can't be one.
    name = "_".join(["toxicity", *docs.columns])
    scored = toxicity.score(docs, model, docs.columns, name)
    return scored.where(F.col(f"`{name}`") < toxicity.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, from a similarity of 0.8."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no question of the folder's benchmark."""
    row = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    found = decontaminate.with_leaked_items(row, read_table(spark, folder, "benchmark"))
    return found.where(F.size("leaked_items") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by its kind."""
    return secret_scan.mask_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return piece_codec.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the ids of the texts that are left."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
