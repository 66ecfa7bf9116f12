"""Find stretches of words that repeat with a short period, and keep one period of each.

A run of period q is a stretch whose words equal those q places on, that no neighbouring
word extends, and that holds at least ``periods`` periods and ``least_words`` words; q is
its smallest period. Block convolution finds them scale by scale. For periods from B to
2B - 1 (B a power of two) the words are cut into blocks of B. Every long enough run has a
whole block near its start that comes again q words later. The sums of squared differences
between a block and all places in the window after it come from one exact integer
transform; where a sum is zero, the distance is a seed, which is extended both ways.

A block with a word that doesn't come again within the window can't repeat, so ordinary
prose is dismissed before any transform. Many documents are read as one sequence, parted by
marks that never repeat. Long texts stand alone; a task needs about 100 bytes of memory for
each byte of its longest one.

A null, empty or blank text has no words and no runs. Repeated rows get equal results, an
empty table gives no rows, and other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgeo.llm.text_arrays import RollingHash, covered, slices, text_bytes, words
from hazardgeo.llm.window_dedup import kept_words

RESULT_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# A prime that is 1 modulo 2**27, and a generator of its units: transforms of up to 2**27 places.
PRIME, GENERATOR = 2013265921, 31
TRANSFORM_PLACES = 1 << 20
NEVER = np.int64(1) << 60


@lru_cache(maxsize=None)
def unit_roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a ``size``-th root of one."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    prime, size = np.uint64(PRIME), rows.shape[1]
    while size > 1:
        halves = rows.reshape(len(rows), -1, 2, size // 2)
        left, right = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack([(left + right) % prime, (left + prime - right) * unit_roots(size, False) % prime], axis=2)
        size //= 2
    return rows.reshape(len(rows), -1)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    prime, places, size = np.uint64(PRIME), rows.shape[1], 2
    while size <= places:
        halves = rows.reshape(len(rows), -1, 2, size // 2)
        left, right = halves[:, :, 0], halves[:, :, 1] * unit_roots(size, True) % prime
        rows = np.stack([(left + right) % prime, (left + prime - right) % prime], axis=2)
        size *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(places, -1, PRIME)) % prime


def repeats_of_blocks(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by start) and distances from ``size`` to twice that at which they come again.

    Codes are first reduced to numbers so small that no sum of squared differences reaches
    the prime, so a few of the distances may be false.
    """
    small = codes % np.uint64(math.isqrt((PRIME - 1) // size) + 1)
    squares = np.append(np.uint64(0), np.cumsum(small * small))
    last, found = len(codes) - 1, [(np.empty(0, np.int64), np.empty(0, np.int64))]
    per_step = max(1, TRANSFORM_PLACES // (2 * size))
    for first in range(0, len(starts), per_step):
        at = starts[first : first + per_step, None]
        block = np.zeros((len(at), 2 * size), np.uint64)
        block[:, -np.arange(size)] = small[at + np.arange(size)]
        window = small[np.minimum(at + size + np.arange(2 * size), last)]
        products = transform_back(transform(block) * transform(window) % np.uint64(PRIME))[:, :size]
        begin = np.minimum(at + size + np.arange(size), last)
        end = np.minimum(begin + size, last + 1)
        sums = squares[at + size] - squares[at] + squares[end] - squares[begin]
        rows, distances = np.nonzero(sums % np.uint64(PRIME) == 2 * products % np.uint64(PRIME))
        found.append((at[rows, 0], distances + size))
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def agreement(hashes: RollingHash, n: int, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many codes agree from places ``left`` and ``right`` on, or before them."""
    length = np.zeros(len(left), np.int64)
    for step in (1 << i for i in range(n.bit_length(), -1, -1)):
        if forward:
            able = np.flatnonzero(right + length + step <= n)
            a, b = left[able] + length[able], right[able] + length[able]
        else:
            able = np.flatnonzero(left - length - step >= 0)
            a, b = left[able] - length[able] - step, right[able] - length[able] - step
        length[able] += step * (hashes.runs(a, a + step) == hashes.runs(b, b + step))
    return length


def find_runs(codes: np.ndarray, longest: int, periods: int, least_words: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs in a sequence of codes, none longer than ``longest``."""
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order][1:] == codes[order][:-1])
    # The longest way from a word of each block to where the word comes again.
    farthest = np.full(len(codes), NEVER)
    farthest[order[again]] = order[again + 1] - order[again]
    hashes, runs, size = RollingHash(codes), {}, 1
    while size * periods <= longest:
        starts = np.flatnonzero(farthest < 2 * size) * size
        # With its window inside a run of a shorter period, a block only repeats at multiples of that period.
        known = np.array(list(runs), np.int64).reshape(-1, 2)
        known = known[known[:, 1] - known[:, 0] >= 3 * size]
        starts = starts[~covered(len(codes), known[:, 0], known[:, 1] - 3 * size + 1)[starts]]
        at, period = repeats_of_blocks(codes, starts, size)
        start = at - agreement(hashes, len(codes), at, at + period, False)
        end = at + period + agreement(hashes, len(codes), at, at + period, True)
        enough = end - start >= np.maximum(least_words, periods * period)
        for a, b, q in np.unique(np.stack([start[enough], end[enough], period[enough]], axis=1), axis=0).tolist():
            # Hashes can only agree too long; the codes themselves decide where a run ends.
            differ = (np.flatnonzero(codes[a : b - q] != codes[a + q : b]) + a).tolist()
            for first, last in zip([a, *(i + 1 for i in differ)], [*(i + q for i in differ), b], strict=True):
                if last - first >= max(least_words, periods * q):
                    runs.setdefault((first, last), q)
        farthest = farthest[: len(farthest) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2
    return [(a, b, q) for (a, b), q in runs.items()]


def collapse_runs(docs: DataFrame, periods: int = 4, least_words: int = 6) -> DataFrame:
    """Per row: ``doc_id``, its ``runs`` by start and period, and ``collapsed``, the text's words
    without those of any run after its first period. ``periods`` is 3 at least."""

    def collapse(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for first, last in slices(batch.column(1)):
                data, offsets = text_bytes(batch.column(1)[first:last])
                found = words(data, offsets)
                # One mark after each text, so that no run crosses from one to the next.
                marks = found.offsets[1:] + np.arange(last - first)
                codes = np.insert(found.codes, found.offsets[1:], ~np.arange(last - first, dtype=np.uint64))
                longest = int(np.diff(found.offsets).max(initial=0))
                each: list[list[dict]] = [[] for _ in range(last - first)]
                repeated = []
                for start, end, period in sorted(find_runs(codes, longest, periods, least_words), key=lambda run: (run[0], run[2])):
                    text = int(np.searchsorted(marks, start))
                    each[text].append({"start": start - text - int(found.offsets[text]), "length": end - start, "period": period})
                    repeated.append((start - text + period, end - text))
                gone = covered(len(found.codes), *np.array(repeated, np.int64).reshape(-1, 2).T)
                kept = [x.decode("utf-8", "replace") for x in kept_words(data, found, ~gone)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(each, RUN_TYPE), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"]
                )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(collapse, RESULT_SCHEMA)


def most_periods_first(left: Column, right: Column) -> Column:
    """Order of two runs by exact length over period, the greater first, then by start and period."""
    by = [right["length"] * left["period"] - left["length"] * right["period"], left["start"] - right["start"], left["period"] - right["period"]]
    return F.when(by[0] != 0, F.signum(by[0])).when(by[1] != 0, F.signum(by[1])).otherwise(F.signum(by[2])).cast("int")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs, the one with most periods, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = F.get(F.array_sort("runs", most_periods_first), F.lit(0))
    found = collapse_runs(docs).withColumn("top", top)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
