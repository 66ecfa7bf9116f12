"""Exact search: the rows with the highest inner product with each query row.

Vectors are sparse rows of whole-number weights by component. Candidates lie in chunks,
each a posting list by component. A task takes one chunk and one block of queries; for a
query it walks the components the query has, scatters weight times posting into a dense
array of scores, and keeps the chunk's best. Spark merges the best of all chunks.

Every candidate is scored against every query, so the work grows with both; memory holds
one chunk and one block. Ties go to the smaller id. A vector that is null or holds a null
or non-finite component takes no part; an empty one scores 0 with all; components that a
shorter vector lacks count as 0. Rows with one id are never matched with each other,
and of several query rows with one id only the least vector is searched for.
Scores are 64-bit integers, which components below 2**40 / dimensions in size can't leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardgeo.llm.text_batches import record_batch
from hazardgeo.sources.tables import read_table

CHUNK_ROWS = 8192
QUERY_ROWS = 256
BEST_SCHEMA = "query_id long, vec_id long, score long"


def sparse_blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Rows (vec_id, weights) in arrays of about ``rows`` vectors each, and their number."""
    count = vectors.count()
    blocks = max(1, -(-count // rows))
    spread = F.pmod(F.xxhash64("vec_id", "weights"), F.lit(blocks))
    return vectors.groupBy(spread.alias(name)).agg(F.collect_list(F.struct("vec_id", "weights")).alias(f"{name}_rows")), blocks


def postings(rows: list[dict]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Ids in order, and for each component the rows that have it and their weights."""
    rows = sorted(rows, key=lambda row: row["vec_id"])
    ids = np.array([row["vec_id"] for row in rows], np.int64)
    sizes = np.array([len(row["weights"]) for row in rows], np.int64)
    dense = np.zeros((int(sizes.max(initial=0)), len(rows)), np.int64)
    for column, row in enumerate(rows):
        dense[: sizes[column], column] = row["weights"]
    return ids, [(at, values[at]) for values in dense for at in [np.flatnonzero(values)]]


def best_of_chunk(query: dict, ids: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the query's ``k`` best in one chunk, and the scores of all positions."""
    scores = np.zeros(len(ids), np.int64)
    for weight, (at, values) in zip(query["weights"], lists, strict=False):
        if weight:
            scores[at] += weight * values
    able = np.flatnonzero(ids != query["vec_id"])
    if len(able) > k:
        least = np.partition(scores[able], len(able) - k)[len(able) - k]
        above, equal = able[scores[able] > least], able[scores[able] == least]
        able = np.append(above, equal[: k - len(above)])
    return able, scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` from two tables of (vec_id long, weights array<long>)."""
    single = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    query_blocks, _ = sparse_blocks(single, QUERY_ROWS, "block")
    chunks, n_chunks = sparse_blocks(candidates, CHUNK_ROWS, "chunk")
    # A copy of each block of queries for each chunk: queries are few next to candidates.
    every_chunk = F.sequence(F.lit(0).cast("long"), F.lit(n_chunks - 1).cast("long"))
    tasks = query_blocks.withColumn("chunk", F.explode(every_chunk))

    def search(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in record_batches for i in range(len(batch))):
            ids, lists = postings(row["chunk_rows"])
            for query in row["block_rows"]:
                at, scores = best_of_chunk(query, ids, lists, k)
                yield record_batch(BEST_SCHEMA, [[query["vec_id"]] * len(at), ids[at], scores[at]])

    # Merged, never broadcast: with a copy for each chunk, the queries outgrow their estimated size.
    best = tasks.join(chunks.hint("merge"), "chunk").select("chunk_rows", "block_rows").mapInArrow(search, BEST_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Finite vectors as whole numbers: ``floor(scale * x)`` of each component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select("vec_id", weights.alias("weights"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one in the folder."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
