"""Main text of small pages made for the test."""

import random

import numpy as np

from hazardgeo.llm.boosted_trees import fit, log_odds
from hazardgeo.llm.main_text import extract_main_text, made_page, main_texts, train
from hazardgeo.llm.page_tree import parse, text_of

ARTICLE = "The river rose by two metres overnight &amp; the lower town was cleared before dawn. Nobody was hurt."
FURNITURE = '<nav><ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li></ul></nav>'
PAGE = f"""<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>var t="</p>";</script></head><body>{FURNITURE}
<!-- note --><div class="ad">Buy one chair and get one chair.</div><article><h1>Flood  in
town</h1><p><b>{ARTICLE}<br><p>{ARTICLE} &#233;&nbsp;x</p></article><div class="comments"><p>First!</p></div><footer>&copy; a paper</footer>"""


def sample_pages(n):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("storm rain wind hill road".split()) for _ in range(rng.randrange(8, 60))) + "." for _ in range(50)]
    return [made_page(rng, texts) for _ in range(n)]


def test_article_is_kept_and_the_rest_dropped(spark):
    rows = [(i, "u", page, "x") for i, page in enumerate(sample_pages(80))]
    odd = [PAGE, None, "", "plain words only", "<p", FURNITURE, "<p>" * 300 + "deep", "<a href='x"]
    rows += [(100 + i, None, page, "x") for i, page in enumerate([*odd, PAGE])]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    text = ARTICLE.replace("&amp;", "&")
    assert got[100] == got[108] == f"Flood in town\n\n{text}\n\n{text} é x"
    assert got[101] == got[102] == got[105] == ""
    assert got[103] == "plain words only"
    assert len(got) == len(rows)


def test_loose_text_beside_blocks_is_judged_too():
    text = " ".join([ARTICLE.replace("&amp;", "and")] * 3)
    page = f'<body><div class="menu">{FURNITURE}</div>{text}<br><br>{text}<div id="footer">All rights reserved.</div><a href="/">Home</a> | <a href="/w">World</a></body>'
    assert main_texts([page], train(sample_pages(80))) == [f"{text} {text}"]


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_blocks_keep_page_order():
    blocks = parse("a<div>b<p>c <i>d</i><p>e</div>f<hr>g")
    for block in blocks:
        block.score = 1.0
    assert text_of(blocks[0]) == ["a", "b", "c d", "e", "f", "g"]


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.3)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((log_odds(model, rows[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_text_below_thousands_of_blocks_is_found():
    blocks = parse("<div>" * 5000 + "<p>Deep <b>down</b></p> here" + "</div>" * 5000 + "<p>up</p>")
    for block in blocks:
        block.score = 1.0
    assert text_of(blocks[0]) == ["Deep down", "here", "up"]
