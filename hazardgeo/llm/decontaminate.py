"""Find benchmark questions in a corpus, also when their numbers and names were changed.

Texts are canonicalised to templates: numbers, units after them and capitalised names
become typed slots. Windows of ``WINDOW`` template words are hashed and joined with those
of the benchmark; a shorter question is one window of its whole length. Windows with fewer
than ``PLAIN`` plain words say too little as templates and must agree word for word.

A document can hold a question several times, also with other values. Each run of
successive shared windows is an occurrence of its own, and its slot values must correspond
one to one (every "Anna" became "Maria"); otherwise it is chance. One such occurrence is
enough.

Everything is built-in column functions. Null and
empty texts match nothing; repeated rows get equal results; an empty benchmark finds
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.sources.tables import read_table

WINDOW = 10
PLAIN = 5
# Benchmarks of more windows than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_WINDOWS = 200_000
TOKEN = r"\p{Nd}+(?:[.,]\p{Nd}+)*|\p{L}+"
UNITS = [
    "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "sec", "seconds", "min", "minutes", "h", "hours", "days", "weeks",
    "months", "years", "percent", "dollars", "euros", "pounds", "cents", "miles", "feet", "inches", "metres", "meters", "litres", "liters", "degrees",
]
NUMBER, UNIT, NAME = "0", "0u", "0n"  # no word of letters equals these


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def tokens_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(TOKEN), F.lit(0))


def is_number(token: Column) -> Column:
    return token.rlike(r"^\p{Nd}")


def template_of(tokens: Column) -> Column:
    """The tokens with slots in place of numbers, units and names."""

    def form(token: Column, at: Column) -> Column:
        first = token.substr(1, 1)
        return (
            F.when((F.ascii(token) < 58) | ((F.ascii(token) > 127) & is_number(token)), NUMBER)
            .when(token.isin(UNITS) & (at > 0) & is_number(F.get(tokens, at - 1)), UNIT)
            .when(first != F.lower(first), NAME)
            .otherwise(token)
        )

    return F.transform(tokens, form)


def is_slot(form: Column) -> Column:
    return form.startswith("0")


def spans(parts: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """At each place, the ``length`` parts from there combined; undefined where fewer follow."""
    if length == 1:
        return parts
    half = length // 2 if length % 2 == 0 else length - 1
    rest = half if length % 2 == 0 else 1
    # Longer spans are made of shorter ones, which reads far fewer elements than combining each anew.
    return let(spans(parts, half, combine), lambda firsts: F.transform(
        firsts, lambda first, at: combine(first, F.get(firsts if rest == half else parts, at + half))
    ))


def windows_of(tokens: Column, template: Column, length: int) -> Column:
    """The hash of the window of ``length`` tokens at each place, null where fewer follow."""
    # Bound first: inside the lambdas of longer spans an unbound array would be computed for every place.
    hashes = let(F.transform(template, lambda form: F.xxhash64(form)), lambda parts: spans(parts, length, lambda a, b: F.xxhash64(a, b)))
    slots = let(F.transform(template, lambda form: is_slot(form).cast("int")), lambda parts: spans(parts, length, lambda a, b: a + b))

    def window(template_hash: Column, at: Column, slots: Column) -> Column:
        exact = F.xxhash64(*[F.get(tokens, at + i) for i in range(length)])
        whole = F.when(F.get(slots, at) <= length - PLAIN, template_hash).otherwise(exact)
        return F.when(at <= F.size(tokens) - length, whole)

    return let(slots, lambda slots: F.transform(hashes, lambda template_hash, at: window(template_hash, at, slots)))


def slot_values(tokens: Column, template: Column, start: Column, length: Column) -> Column:
    """The texts under the slots of the window that begins at ``start`` (from 0)."""
    window = F.arrays_zip(F.slice(tokens, start + 1, length).alias("value"), F.slice(template, start + 1, length).alias("form"))
    return F.transform(F.filter(window, lambda x: is_slot(x["form"])), lambda x: x["value"])


def benchmark_windows(benchmark: DataFrame, lengths: list[int]) -> DataFrame:
    """``window, item_id, question, item_start, length, item_values`` of all windows."""
    questions = benchmark.select("item_id", F.xxhash64("text").alias("question"), tokens_of(F.col("text")).alias("tokens"))

    def of_length(length: int) -> DataFrame:
        def of_template(template: Column) -> Column:
            return F.transform(windows_of(F.col("tokens"), template, length), lambda window, start: F.struct(
                window.alias("window"), start.alias("item_start"), F.lit(length).alias("length"),
                slot_values(F.col("tokens"), template, start, F.lit(length)).alias("item_values"),
            ))

        fitting = questions.where(F.least(F.size("tokens"), F.lit(WINDOW)) == length)
        return fitting.select("item_id", "question", F.explode(let(template_of(F.col("tokens")), of_template)).alias("each"))

    windows = reduce(DataFrame.union, map(of_length, lengths)).select("item_id", "question", "each.*")
    return windows.where("window is not null").dropDuplicates()


def occurrences(windows: Column) -> Column:
    """The sorted shared windows, parted into runs that go on in the document as in the question."""

    def begins(at: Column) -> Column:
        last, this = F.get(windows, at - 1), F.get(windows, at)
        same = [last[name].eqNullSafe(this[name]) for name in ("item_id", "question", "shift")]
        return ~(same[0] & same[1] & same[2] & (last["start"] + 1).eqNullSafe(this["start"]))

    firsts = F.filter(F.sequence(F.lit(0), F.size(windows) - 1), begins)
    return let(firsts, lambda firsts: F.transform(
        firsts, lambda first, i: F.slice(windows, first + 1, F.coalesce(F.get(firsts, i + 1), F.size(windows)) - first)
    ))


def one_to_one(distinct: Column) -> Column:
    """Whether each left value is in one of the distinct pairs, and each right value too."""
    left = F.array_distinct(F.transform(distinct, lambda x: x["ours"]))
    right = F.array_distinct(F.transform(distinct, lambda x: x["theirs"]))
    return (F.size(left) == F.size(distinct)) & (F.size(right) == F.size(distinct))


def with_leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaked_items``, the ids of the benchmark questions each row repeats; a
    column of that name is replaced."""
    sizes = benchmark.select(F.least(F.size(tokens_of(F.col("text"))), F.lit(WINDOW)).alias("length")).where("length > 0").distinct()
    lengths = sorted(row.length for row in sizes.collect()) or [WINDOW]
    theirs = benchmark_windows(benchmark, lengths)
    if theirs.count() <= MAX_BROADCAST_WINDOWS:
        theirs = F.broadcast(theirs)
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    row_key = F.xxhash64("doc_id", text)

    def all_windows(tokens: Column) -> Column:
        # One window of each length for every token, so that a place tells the start.
        return let(template_of(tokens), lambda template: F.struct(
            F.size(tokens).alias("n_tokens"), F.concat(*[windows_of(tokens, template, length) for length in lengths]).alias("windows")
        ))

    ours = docs.select(row_key.alias("row_key"), let(tokens_of(text), all_windows).alias("ours"))
    # The outer form, as Spark would compute the windows again to filter empty arrays before the plain one.
    placed = ours.select("row_key", F.col("ours.n_tokens").alias("n_tokens"), F.posexplode_outer("ours.windows").alias("place", "window"))
    start = F.expr("place % n_tokens")
    shared = placed.join(theirs, "window").withColumn("start", start).withColumn("shift", F.col("start") - F.col("item_start"))
    # Only equal rows share a key, so copies of a text are spread over tasks.
    hits = shared.groupBy("row_key").agg(F.collect_set(F.struct("item_id", "question", "shift", "start", "length", "item_values")).alias("shared_windows"))
    # The caller's columns are packed, so that none clashes with these.
    packed = docs.select(row_key.alias("row_key"), F.struct(*docs.columns).alias("row"))
    joined = packed.join(hits, "row_key", "left")

    def matching(tokens: Column, template: Column) -> Column:
        def pairs(window: Column) -> Column:
            ours = slot_values(tokens, template, window["start"], window["length"])
            return F.arrays_zip(ours.alias("ours"), window["item_values"].alias("theirs"))

        def values_match(windows: Column) -> Column:
            return let(F.array_distinct(F.flatten(F.transform(windows, pairs))), one_to_one)

        found = F.filter(let(F.array_sort("shared_windows"), occurrences), values_match)
        return F.array_sort(F.array_distinct(F.transform(found, lambda windows: F.get(windows, F.lit(0))["item_id"])))

    leaked = let(tokens_of(F.col("row.text")), lambda tokens: let(template_of(tokens), lambda template: matching(tokens, template)))
    leaked = F.when(F.col("shared_windows").isNotNull(), leaked)
    found = F.coalesce(leaked, F.array().cast("array<bigint>")).alias("leaked_items")
    return joined.select(*[F.col("row").getField(name).alias(name) for name in docs.columns if name != "leaked_items"], found)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the folder's documents that repeats a benchmark question, with the question."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaked_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaked_items").alias("item_id"))
