"""Extract the main text of web pages with boosted trees over their block elements.

A model says of each block how likely it holds main text anywhere. The choice is then
made for the tree as a whole: a block is either dropped with all below it, or kept while
its children are decided in turn, whichever makes all labels together most likely. So no
kept block lies in a dropped one.

There are no labelled pages, so the model is trained on made ones: the paragraphs of at
most ``SAMPLE_PAGES`` pages are laid out anew, among menus, notices, comments and the
like, under many tags and class names. Every whole page is then read.

Blocks are trimmed, their white space is single spaces, and an empty line parts them. A
null or empty page, and one without main text, gives an empty string. Repeated rows give
equal texts.
"""

from __future__ import annotations

import pickle
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.llm.boosted_trees import Tree, fit, log_odds
from hazardgeo.llm.page_tree import LOOSE, Block, features, parse, text_of
from hazardgeo.llm.text_arrays import slices
from hazardgeo.sources.tables import read_table

SAMPLE_PAGES = 300
MADE_PAGES = 1500
MARK = "data-main"  # attribute of the made pages' true main text
TEXT_FRAMES = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="story"', "div", "section"]
FURNITURE = [
    ("nav", "links"), ("header", "links"), ("aside", "text"), ("footer", "text"), ('div class="ad"', "text"), ('div class="sidebar"', "links"), ('div class="menu"', "links"),
    ('div class="comments"', "text"), ('section id="comments"', "text"), ('div class="cookie-notice"', "text"), ('div class="related"', "links"), ("form", "text"),
    ('div class="share"', "links"), ('div class="newsletter signup"', "text"), ('div id="footer"', "text"), ('div class="alert"', "text"),
    ("p", "row"),
]


def made_page(rng: random.Random, texts: list[str]) -> str:
    """A page of known main text in a layout drawn at random."""

    def furniture() -> str:
        frame, kind = rng.choice(FURNITURE)
        words = rng.choice(texts).split()
        if kind == "links":
            inner = "<ul>" + "".join(f'<li><a href="/">{" ".join(words[i : i + 2])}</a></li>' for i in range(rng.randrange(2, 9))) + "</ul>"
        elif kind == "row":
            inner = " | ".join(f'<a href="/">{" ".join(words[i : i + 2])}</a>' for i in range(rng.randrange(2, 9)))
        else:
            said = [" ".join(words[: rng.randrange(3, 40)]) for _ in range(rng.randrange(1, 4))]
            inner = "".join(f"<p>{text}</p>" for text in said) if rng.random() < 0.5 else said[0]
        return f"<{frame}>{inner}</{frame.split()[0]}>"

    frame = rng.choice([*TEXT_FRAMES, ""])
    body = [f"<p {MARK}>{rng.choice(texts)}</p>" for _ in range(rng.randrange(1, 9))]
    if rng.random() < 0.8:
        body.insert(0, f"<h1 {MARK}>{' '.join(rng.choice(texts).split()[: rng.randrange(1, 12)])}</h1>")
    if rng.random() < 0.3:
        body.insert(rng.randrange(1, len(body) + 1), furniture())
    text = "".join(body)
    if frame:
        text = f"<{frame} {MARK}>{text}</{frame.split()[0]}>"
    if rng.random() < 0.3:
        text = f"<div {MARK}>{furniture()}{text}{furniture()}</div>"
    before, after = ("".join(furniture() for _ in range(rng.randrange(4))) for _ in range(2))
    return f"{before}{text}{after}"


def train(pages: list[str]) -> list[Tree]:
    """Fit the model on pages made of the given ones' texts."""
    texts = sorted({item for page in pages for block in parse(page) for item in block.items if isinstance(item, str) and len(item) > 20})
    if not texts:
        return []
    rng, rows, labels = random.Random(1), [], []
    for _ in range(MADE_PAGES):
        blocks = parse(made_page(rng, [x.replace("<", " ").replace("&", " ") for x in rng.sample(texts, min(len(texts), 20))]))
        labels += [block.parent is None or {"data", "main"} <= block.words for block in blocks]
        for block in blocks:
            # The mark would give the answer away.
            if {"data", "main"} <= block.words:
                block.words -= {"data", "main"}
        rows += features(blocks)
    return fit(np.array(rows, float), np.array(labels, float))


def train_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = [page for batch in record_batches for page in batch.column(0).to_pylist()]
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(pages))])], names=["model"])


def decide(blocks: list[Block], odds: np.ndarray) -> None:
    """Give kept blocks a score above 0: the likeliest labels without contradiction."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    place = {id(block): i for i, block in enumerate(blocks)}
    best = keep.copy()
    for i in range(len(blocks) - 1, 0, -1):
        parent = place[id(blocks[i].parent)]
        blocks[i].score = best[i] - drop[i] or -1.0
        best[parent] += max(best[i], drop[i])
        drop[parent] += drop[i]


def main_texts(pages: list[str], model: list[Tree]) -> list[str]:
    parsed = [parse(page or "") for page in pages]
    if not model or not parsed:
        return [""] * len(pages)
    odds = log_odds(model, np.array([row for blocks in parsed for row in features(blocks)], float))
    cuts, out = np.cumsum([len(blocks) for blocks in parsed]), []
    for blocks, own in zip(parsed, np.split(odds, cuts[:-1]), strict=True):
        decide(blocks, own)
        # A page of nothing but loose text has no furniture to tell it from.
        if all(block.tag == LOOSE for block in blocks[1:]):
            for block in blocks[1:]:
                block.score = 1.0
        out.append("\n\n".join(text_of(blocks[0])))
    return out


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id, url`` and ``text``, the main text of every row's ``html``."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    sample = rows.where("html is not null").orderBy(F.xxhash64("page_id", F.lit(3)), "page_id").limit(sample_pages).select("html")
    trained = sample.repartition(1).mapInArrow(train_partition, "model binary").collect()
    model = pickle.loads(trained[0][0]) if trained else []

    def extract(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for first, last in slices(batch.column(2)):
                part = batch.slice(first, last - first)
                texts = main_texts(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.mapInArrow(extract, "page_id long, url string, text string")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of the folder's pages, and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
