"""A place recogniser that learns from people's labels, compared with gazetteer matching.

Readers mark the places that articles name. A maximum-entropy tagger learns from their
marks how places stand in a text: every word is the begin of a place, inside one or outside,
judged by the word, its form and its neighbours; the likeliest sequence of tags gives the
names. So it finds places that the gazetteer lacks or spells otherwise, and passes over
organisations named after places.

Articles are dealt to ``FOLDS`` groups by a hash of their ids. Each group is read by a model
that learned from the others only, one model a task, on at most ``max_articles`` articles.
All annotated articles are read.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgeo.operators.places import PLACE_LABELS, extract_locations

FOLDS = 4
MAX_ARTICLES = 4_000
FEATURE_BITS = 17
EPOCHS = 8
BATCH_WORDS = 64
RATE = 0.3
OUTSIDE, BEGIN, INSIDE = range(3)
# A word is a run of letters, digits and underscores with the accents written after them.
WORD = re.compile(r"[\w\u0300-\u036f]+")
FIELDS = ("title", "description")


def word_shape(word: str) -> str:
    """Upper-case letters as X, others as x, digits as d; runs of a symbol count once."""
    symbols = ["X" if c.isupper() else "d" if c.isdigit() else "x" for c in word]
    return "".join(c for i, c in enumerate(symbols) if i == 0 or symbols[i - 1] != c)


def word_features(text: str, words: list[re.Match]) -> np.ndarray:
    """A row of feature numbers for each word: itself, its form, neighbours and what parts them."""
    lower = ["<<", "<", *(w[0].lower() for w in words), ">", ">>"]
    shapes = ["", "", *(word_shape(w[0]) for w in words), "", ""]
    ends = [0, *(w.end() for w in words)]
    gaps = [text[ends[i] : w.start()].strip() for i, w in enumerate(words)] + [text[ends[-1] :].strip()]
    rows = []
    for i in range(len(words)):
        at = i + 2
        parts = (
            lower[at], shapes[at], lower[at][:3], lower[at][-3:], lower[at - 1], lower[at + 1], f"{lower[at - 2]} {lower[at - 1]}",
            f"{lower[at + 1]} {lower[at + 2]}", f"{lower[at - 1]} {lower[at + 1]}", shapes[at - 1], shapes[at + 1], f"{shapes[at - 1]} {shapes[at]} {shapes[at + 1]}",
            gaps[i], gaps[i + 1], f"{gaps[i]} {shapes[at - 1]} {lower[at - 2]}", f"{lower[at + 2]} {shapes[at + 1]}", "",
        )
        rows.append([zlib.crc32(f"{kind}={part}".encode()) >> (32 - FEATURE_BITS) for kind, part in enumerate(parts)])
    return np.array(rows, np.int64)


def marked_tags(text: str, words: list[re.Match], spans: list) -> list[int]:
    """The tag of each word under the spans that fit the text; longer spans win."""
    tags = [OUTSIDE] * len(words)
    for span in sorted(spans, key=lambda s: s["end"] - s["start"]):
        if text[span["start"] : span["end"]] == span["text"]:
            inside = [i for i, w in enumerate(words) if span["start"] <= w.start() and w.end() <= span["end"]]
            for i in inside:
                tags[i] = INSIDE if i > inside[0] else BEGIN
    return tags


def train_tagger(articles: pd.DataFrame) -> np.ndarray:
    """Weights by feature and tag, from articles with their marked ``spans``."""
    features, tags = [], []
    for row in articles.sort_values("article_id").to_dict("records"):
        for field in FIELDS:
            text = row[field] or ""
            words = list(WORD.finditer(text))
            if words:
                features.append(word_features(text, words))
                tags += marked_tags(text, words, [s for s in row["spans"] if s["field"] == field])
    weights = np.zeros((1 << FEATURE_BITS, 3))
    if not features:
        return weights
    table, truth = np.concatenate(features), np.eye(3)[tags]
    squares, rng = np.full_like(weights, 1e-6), np.random.default_rng(1)
    for _ in range(EPOCHS):
        order = rng.permutation(len(table))
        for first in range(0, len(order), BATCH_WORDS):
            at = order[first : first + BATCH_WORDS]
            sums = weights[table[at]].sum(axis=1)
            powers = np.exp(sums - sums.max(axis=1, keepdims=True))
            error = powers / powers.sum(axis=1, keepdims=True) - truth[at]
            used, which = np.unique(table[at], return_inverse=True)
            gradient = np.zeros((len(used), 3))
            np.add.at(gradient, which.reshape(len(at), -1), error[:, None, :])
            squares[used] += gradient**2
            weights[used] -= RATE * gradient / np.sqrt(squares[used])
    return weights


def find_places(text: str | None, weights: np.ndarray) -> list[str]:
    """The names of places in a text, as they stand there."""
    words = list(WORD.finditer(text or ""))
    if not words:
        return []
    scores = weights[word_features(text, words)].sum(axis=1)
    # The best way to each tag; no place goes on that hasn't begun.
    best, came_from = scores[0] + [0, 0, -np.inf], []
    for own in scores[1:]:
        before = np.array([best, best, [-np.inf, best[BEGIN], best[INSIDE]]])
        came_from.append(before.argmax(axis=1))
        best = own + before.max(axis=1)
    tags = [int(best.argmax())]
    for back in reversed(came_from):
        tags.append(int(back[tags[-1]]))
    tags.reverse()
    found = []
    for word, tag in zip(words, tags, strict=True):
        if tag == BEGIN:
            found.append([word.start(), word.end()])
        elif tag == INSIDE:
            found[-1][1] = word.end()
    return [text[start:end] for start, end in found]


def annotated_articles(articles: DataFrame, annotations: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``article_id, title, description, spans, fold``: each article with all its readers' marks."""
    marked = annotations.groupBy("article_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    single = articles.select("article_id", "title", "description").dropDuplicates(["article_id"])
    fold = F.pmod(F.xxhash64("article_id", F.lit(5)), F.lit(folds)).cast("int")
    return single.join(marked, "article_id").withColumn("fold", fold)


def train_taggers(annotated: DataFrame, folds: int = FOLDS, max_articles: int = MAX_ARTICLES) -> dict[int, np.ndarray]:
    """For each fold a tagger that learned from articles of the other folds."""
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda fold: fold != F.col("fold"))
    whole = F.filter("spans", lambda span: span["field"].isNotNull() & span["start"].isNotNull() & span["end"].isNotNull() & span["text"].isNotNull())
    copies = annotated.select("article_id", "title", "description", whole.alias("spans"), F.explode(others).alias("reads"))
    order = Window.partitionBy("reads").orderBy(F.xxhash64("article_id", F.lit(9)), "article_id")
    chosen = copies.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_articles)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        weights = train_tagger(rows).astype(np.float32)
        return pd.DataFrame({"reads": [rows["reads"].iloc[0]], "weights": [pickle.dumps(weights)]})

    trained = chosen.groupBy("reads").applyInPandas(train, "reads int, weights binary").collect()
    return {row["reads"]: pickle.loads(row["weights"]) for row in trained}


def recognised_names(annotated: DataFrame, taggers: dict[int, np.ndarray]) -> DataFrame:
    """``article_id, recognised``: the names found by the tagger that didn't learn from the article."""
    shared = annotated.sparkSession.sparkContext.broadcast(taggers)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for fold, *texts in zip(rows["fold"], *(rows[field] for field in FIELDS), strict=True):
                weights = shared.value.get(fold)
                names = [] if weights is None else [name for text in texts for name in find_places(text, weights)]
                found.append(sorted(set(names)))
            yield pd.DataFrame({"article_id": rows["article_id"], "recognised": found})

    return annotated.select("article_id", "fold", *FIELDS).mapInPandas(read, "article_id long, recognised array<string>")


def compare_place_finders(articles: DataFrame, annotations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per annotated article the distinct names that people labelled, that gazetteer matching
    found (``matched``) and that the tagger ``recognised``, each sorted, empty if none."""
    annotated = annotated_articles(articles, annotations).checkpoint()
    matched = extract_locations(annotated, gazetteer).groupBy("article_id").agg(F.sort_array(F.collect_set("name")).alias("matched"))
    places = F.filter("spans", lambda span: span["label"].isin(*PLACE_LABELS) & span["text"].isNotNull())
    labelled = annotated.select("article_id", F.sort_array(F.array_distinct(F.transform(places, lambda span: span["text"]))).alias("labelled"))
    recognised = recognised_names(annotated, train_taggers(annotated))
    none = F.array().cast("array<string>")
    return labelled.join(matched, "article_id", "left").join(recognised, "article_id").select(
        "article_id", F.coalesce("labelled", none).alias("labelled"), F.coalesce("matched", none).alias("matched"), "recognised"
    )


def finder_scores(compared: DataFrame) -> DataFrame:
    """``finder, precision, recall, f1`` of both finders against the labelled names."""

    def score(finder: str) -> Column:
        both, found, labelled = (F.sum(F.size(c)) for c in (F.array_intersect("labelled", finder), F.col(finder), F.col("labelled")))
        ratio = lambda a, b: F.try_divide(a.cast("double"), b)
        return F.struct(
            F.lit(finder).alias("finder"), ratio(both, found).alias("precision"), ratio(both, labelled).alias("recall"), ratio(2 * both, found + labelled).alias("f1")
        )

    return compared.agg(F.array(score("matched"), score("recognised")).alias("scores")).select(F.inline("scores"))
