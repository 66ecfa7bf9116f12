"""Toxicity scores from a logistic regression trained with FTRL-proximal updates.

Features are hashes of a text's words, of neighbouring word pairs and of pairs with one
word between them; each counts once per text, so a long text is not diluted. Each
coordinate has its own learning rate, and the L1 term leaves most weights at zero: the
model is a short list of hashes and weights that every task can hold.

Training reads at most ``max_rows`` labelled texts, drawn by a hash of their ids, and
runs in one task; scoring reads every whole text. A null or empty text has no features
and gets the score of the intercept. Repeated rows are scored alike. Labels that are
null are ignored; of several labels for one id the highest counts. Without any label
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.llm.text_arrays import IS_SPACE, LOWER_CASE, mix, slices, text_bytes, words
from hazardgeo.sources.tables import read_table

MAX_TRAINING_ROWS = 12_000
LEAST_TEXTS = 5
EPOCHS = 8
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
TOXIC_FROM = 0.3

# Words are runs of letters and digits: ASCII punctuation separates them too.
IS_BREAK = IS_SPACE.copy()
IS_BREAK[[i for i in range(128) if not chr(i).isalnum()]] = True

FILTER_BITS = 22


class Model(NamedTuple):
    """Sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All features of several texts, and the number of the text each belongs to."""
    found = words(LOWER_CASE[data], offsets, IS_BREAK)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.offsets))
    features, owners = [found.codes], [owner]
    for gap in (1, 2):
        together = np.flatnonzero(owner[gap:] == owner[:-gap])
        pair = found.codes[together] * np.uint64(2 * gap + 1) + mix(found.codes[together + gap])
        features.append(mix(pair))
        owners.append(owner[together])
    return np.concatenate(features), np.concatenate(owners)


def training_features(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        for first, last in slices(batch.column(2)):
            part = batch.slice(first, last - first)
            features, owner = text_features(*text_bytes(part.column(2)))
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(part) + 1))
            each = [np.unique(features[order[a:b]]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(each, pa.binary())], names=["place", "label", "features"])


def train(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """FTRL-proximal over texts given as arrays of distinct features."""
    known, times = np.unique(np.concatenate([np.empty(0, np.uint64), *texts]), return_counts=True)
    known = known[times >= LEAST_TEXTS]
    rows = []
    for features in texts:
        at = np.searchsorted(known, features)
        at = at[at < len(known)] if len(known) else at[:0]
        features = features[: len(at)]
        rows.append(np.append(at[known[at] == features], len(known)))
    z, n, w = (np.zeros(len(known) + 1) for _ in range(3))
    for _ in range(EPOCHS):
        for at, label in zip(rows, labels, strict=True):
            gradient = 1 / (1 + np.exp(-np.clip(w[at].sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w[at]
            n[at] += gradient**2
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
            w[at] = -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
    used = np.flatnonzero(w[:-1])
    return Model(known[used], w[used], float(w[-1]))


def train_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [row for batch in record_batches for row in zip(batch["label"].to_pylist(), batch["features"].to_pylist(), strict=True)]
    if table:
        model = train([np.frombuffer(features, np.uint64) for _, features in table], np.array([label for label, _ in table]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.intercept])],
            names=["features", "weights", "intercept"],
        )


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Train on the texts of ``docs`` that ``labels`` marks by ``doc_id`` with 0 or 1."""
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    place = F.xxhash64("doc_id", F.lit(7))
    share = min(1.0, max_rows / max(marked.count(), 1))
    drawn = marked.where(F.pmod(place, F.lit(1 << 20)) < int(share * (1 << 20)))
    # The draw can come out a little too large; the same rows go every time.
    chosen = drawn.orderBy(place, "doc_id").limit(max_rows)
    # At most max_rows pairs of numbers, so the texts need not be shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = rows.select(place.alias("place"), F.col("label").cast("int").alias("label"), "text").mapInArrow(
        training_features, "place long, label int, features binary"
    )
    trained = features.repartition(1).sortWithinPartitions("place", "features").mapInArrow(
        train_partition, "features binary, weights binary, intercept double"
    ).collect()
    if not trained:
        return Model(np.empty(0, np.uint64), np.empty(0), 0.0)
    return Model(np.frombuffer(trained[0][0], np.uint64), np.frombuffer(trained[0][1]), trained[0][2])


def score(docs: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row and, under ``name``, the score of its ``text``, from 0 to 1."""
    kept = docs.select(*keep, F.col("text").cast("string").alias("scored text"))

    def score_batches(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - FILTER_BITS)
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[model.features >> shift] = True
        for batch in record_batches:
            sums = [np.empty(0)]
            for first, last in slices(batch.column(len(keep))):
                features, owner = text_features(*text_bytes(batch.column(len(keep))[first:last]))
                some = likely[features >> shift]
                features, owner = features[some], owner[some]
                at = np.minimum(np.searchsorted(model.features, features), max(len(model.features) - 1, 0))
                hit = model.features[at] == features
                pairs = np.unique(owner[hit] * max(len(model.features), 1) + at[hit])
                owner, at = np.divmod(pairs, max(len(model.features), 1))
                sums.append(np.bincount(owner, model.weights[at], last - first))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.intercept, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*keep, name])

    schema = kept.drop("scored text").schema.add(name, "double")
    return kept.mapInArrow(score_batches, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels are kept for judging the model."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """A score for each of the folder's documents, learned from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score(docs, fit(docs, labels), ["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
