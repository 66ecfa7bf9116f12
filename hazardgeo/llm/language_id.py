"""Tell the language of a text from averaged embeddings of its subwords.

A text's subwords are all strings of 2 to 4 bytes within a word, its edges marked, in lower
case. Each is hashed to one of ``BUCKETS`` embeddings; their mean over the whole text goes
through a linear softmax. Embeddings and weights are trained together by stochastic gradient
descent. Both steps are linear, so for scoring they are multiplied out to one row of language
scores for each bucket.

Training reads whole texts: up to ``per_language`` of each language, drawn by a hash of their
ids. Each is also read as a short piece, since an average over few subwords varies more. A
fifth of them only calibrates: it sets the temperature that makes scores match the share of
right answers, and the score from which at most ``ERRORS`` of the accepted answers are wrong.
Answers below that are marked as not accepted; they are given all the same.

A null text and one without a letter are ``und`` with score 0, as is everything when there is
nothing to learn from. Repeated rows are scored alike.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardgeo.llm.text_arrays import IS_SPACE, mix, slices, text_bytes
from hazardgeo.sources.tables import broadcast_if_small, read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)
DIMENSIONS = 16
EPOCHS = 4
RATE = 0.5
PER_LANGUAGE = 1000
PIECE_WORDS = 8
ERRORS = 0.01
SCORE_BYTES = 250_000

# Bytes that part words: white space, digits and punctuation of ASCII.
IS_BREAK = IS_SPACE.copy()
IS_BREAK[[i for i in range(128) if not chr(i).isalpha()]] = True


class Model(NamedTuple):
    """Languages, a row of their scores for each bucket, their intercepts, and what was calibrated."""

    languages: list[str]
    scores: np.ndarray
    intercepts: np.ndarray
    temperature: float
    accept_from: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of several texts, and the number of the text each belongs to."""
    # A break after each text, and every break the same byte.
    codes = np.insert(np.where(IS_BREAK[data], np.uint8(32), data), offsets[1:], np.uint8(32)).astype(np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    inside = codes != 32
    found, owners = [], []
    for size in SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            break
        # Only the first and the last byte may be a break.
        whole = np.ones(n, bool) if size > 2 else inside[:n] | inside[1 : n + 1]
        packed = np.full(n, size, np.uint64)
        for i in range(size):
            packed = packed << np.uint64(8) | codes[i : i + n]
            if 0 < i < size - 1:
                whole &= inside[i : i + n]
        at = np.flatnonzero(whole & (owner[:n] == owner[size - 1 :]))
        found.append((mix(packed[at]) >> np.uint64(48)).astype(np.int64) % BUCKETS)
        owners.append(owner[at])
    return np.concatenate([np.empty(0, np.int64), *found]), np.concatenate([np.empty(0, np.int64), *owners])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their shares of its subwords."""
    out = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found, times = np.unique(subwords(data, np.array([0, len(data)]))[0], return_counts=True)
        out.append((found, times / max(times.sum(), 1)))
    return out


def train(texts: list[str], languages: list[str]) -> Model:
    """Fit embeddings, softmax and calibration to texts of known languages."""
    rng = np.random.default_rng(1)
    names = sorted(set(languages))
    labels = np.array([names.index(language) for language in languages])
    pieces = []
    for text in texts:
        words = text.split()
        first = int(rng.integers(max(1, len(words) - PIECE_WORDS)))
        pieces.append(" ".join(words[first : first + int(rng.integers(1, PIECE_WORDS + 1))]))
    examples = list(zip(bags(texts) + bags(pieces), np.append(labels, labels), strict=True))
    judges = np.tile(np.arange(len(texts)) % 5 == 4, 2)
    learn = [x for x, judge in zip(examples, judges, strict=True) if not judge and len(x[0][0])]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, intercepts = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    steps = EPOCHS * len(learn)
    for done in range(steps):
        if done % len(learn) == 0:
            order = rng.permutation(len(learn))
        (found, shares), label = learn[order[done % len(learn)]]
        rate = RATE * (1 - done / steps)
        mean = shares @ embeddings[found]
        error = softmax(mean @ weights + intercepts)
        error[label] -= 1
        # A mean hardly moves with each of its many parts, so their steps grow with their number.
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        intercepts -= rate * 0.1 * error
        embeddings[found] -= rate * np.sqrt(len(found)) * np.outer(shares, back)
    scores = embeddings @ weights
    calibrate = [x for x, judge in zip(examples, judges, strict=True) if judge and len(x[0][0])] or learn
    if not calibrate:
        return Model(names, scores.astype(np.float32), intercepts, 1.0, 0.0)
    raw = np.array([shares @ scores[found] + intercepts for (found, shares), _ in calibrate])
    truth = np.array([label for _, label in calibrate])
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(raw / t)[np.arange(len(raw)), truth] + 1e-12).mean())
    best = softmax(raw / temperature)
    right, sure = best.argmax(axis=1) == truth, best.max(axis=1)
    order = np.argsort(-sure, kind="stable")
    wrong = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    accepted = np.flatnonzero(wrong <= ERRORS)
    return Model(names, scores.astype(np.float32), intercepts, float(temperature), float(sure[order][accepted[-1]]) if len(accepted) else 1.0)


def train_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in record_batches for row in zip(batch["lang"].to_pylist(), pc.utf8_lower(batch["text"]).to_pylist(), strict=True)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train([text for _, text in rows], [lang for lang, _ in rows]))])], names=["model"])


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Train on rows (doc_id, text, lang) of ``docs``; None if no text has a language."""
    known = docs.where("lang is not null and doc_id is not null and text is not null")
    place = F.xxhash64("doc_id", F.lit(11))
    # Narrow rows are ranked, and each task keeps its own first ones before the shuffle.
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    ranked = known.select("doc_id", "lang", place.alias("place")).withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= per_language).select("doc_id", "lang").distinct()
    texts = known.select("doc_id", "lang", "text").join(broadcast_if_small(chosen), ["doc_id", "lang"])
    # One row for each id, should an id have several.
    single = texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    trained = single.repartition(1).sortWithinPartitions(place, "lang").select("lang", "text").mapInArrow(train_partition, "model binary").collect()
    return pickle.loads(trained[0][0]) if trained else None


def score_texts(column: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its score."""
    best, sure = np.zeros(len(column), np.int64), np.zeros(len(column))
    for first, last in slices(column, SCORE_BYTES):
        found, owner = subwords(*text_bytes(pc.utf8_lower(column[first:last])))
        sums = np.stack([np.bincount(owner, scores[found], last - first) for scores in model.scores.T], axis=1)
        means = sums / np.maximum(np.bincount(owner, minlength=last - first), 1)[:, None] + model.intercepts
        shares = softmax(means / model.temperature)
        best[first:last], sure[first:last] = shares.argmax(axis=1), shares.max(axis=1)
    lettered = np.array(pc.fill_null(pc.match_substring_regex(column, r"\pL"), False))
    return [model.languages[i] if some else UNKNOWN for i, some in zip(best, lettered, strict=True)], np.where(lettered, sure, 0.0)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, and ``accepted``."""
    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("string").alias("text"))
    schema = rows.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            names, sure = score_texts(batch.column(1), shared.value)
            accepted = (sure > 0) & (sure >= shared.value.accept_from)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(sure), pa.array(accepted)], names=schema.names)

    return rows.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose languages are kept for judging the model."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of the folder's documents, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
