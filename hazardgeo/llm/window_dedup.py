"""Remove passages of many words that a corpus holds more than once.

Every run of ``window`` consecutive words of a document gets a Rabin-Karp hash. Spark
counts which hashes occur more than once, in the same document or another, and the
words under repeated windows, merged to maximal runs, are removed from every copy.
Windows are judged on the input, not on what is left of it.

A null or empty text has no words. Documents shorter than a window, an empty table and
texts without any repeat come back whole. Repeated rows repeat each other. Windows are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.llm import text_batches
from hazardgeo.llm.text_arrays import RollingHash, Words, covered, words
from hazardgeo.sources.tables import read_table

RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def window_hashes(found: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie within one text, and the windows' hashes."""
    hashes = RollingHash(found.codes).windows(window)
    ends = np.repeat(found.offsets[1:], np.diff(found.offsets))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= ends[: len(hashes)])
    return starts, hashes[starts]


def kept_words(data: np.ndarray, found: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    text_of = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))[keep]
    starts, ends = found.starts[keep], found.ends[keep]
    spaced = np.append(text_of[1:] == text_of[:-1], False)[: len(ends)]
    out = np.append(data, np.uint8(0))
    out[ends[spaced]] = ord(" ")
    taken = covered(len(out), starts, ends + spaced)
    sizes = np.bincount(text_of, ends - starts + spaced, len(found.offsets) - 1).astype(np.int64)
    cuts, joined = np.append(0, np.cumsum(sizes)), out[taken].tobytes()
    return [joined[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def remove_repeated_windows(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed`` and ``kept``, the words left."""
    batches = text_batches.write_text_batches(docs, doc_id, text)
    total = batches.agg(F.sum("n_bytes")).first()[0] or 0
    slots = text_batches.slot_count(total // 6)

    def send(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row in batch.to_pylist():
                found = words(*text_batches.unpack_texts(row["sizes"], row["packed"]))
                keys = np.unique(window_hashes(found, window)[1])
                yield text_batches.key_rows(0, row["batch_id"], keys, slots)

    def remove(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row in batch.to_pylist():
                data, offsets = text_batches.unpack_texts(row["sizes"], row["packed"])
                found = words(data, offsets)
                starts, hashes = window_hashes(found, window)
                keys, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
                elsewhere, _ = text_batches.read_answers(row["answers"], 0, keys, slots)
                repeated = starts[((times > 1) | elsewhere)[which]]
                gone = covered(len(found.codes), repeated, repeated + window)
                n_words = np.diff(found.offsets)
                before = np.append(0, np.cumsum(gone))
                n_removed = before[found.offsets[1:]] - before[found.offsets[:-1]]
                kept = [x.decode("utf-8", "replace") for x in kept_words(data, found, ~gone)]
                yield text_batches.record_batch(RESULT_SCHEMA, [row["doc_ids"], n_words, n_removed, kept])

    answers = text_batches.keys_elsewhere(batches.mapInArrow(send, text_batches.KEYS_SCHEMA))
    return batches.join(answers, "batch_id", "left").mapInArrow(remove, RESULT_SCHEMA)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's documents once 35-word repeats are gone."""
    cleaned = remove_repeated_windows(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
