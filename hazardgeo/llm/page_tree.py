"""Web pages as trees of block elements, with the features that tell text from furniture."""

from __future__ import annotations

import math
import re
from html import unescape

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>""", re.DOTALL)
# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object", "canvas"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stay within the line and so within a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# An element that ends when the next of its kind begins.
ENDS_WITH_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LOOSE = "#text"  # a run of text that stands directly in the page, as a block of its own
TAG_GROUPS = [{"nav"}, {"header"}, {"footer"}, {"aside"}, {"form", "button", "fieldset"}, {"ul", "ol", "dl"}, {"li"}, {"p", LOOSE}, HEADINGS, {"article", "main"}, {"div", "section"}, {"table"}]
ATTRIBUTE_WORD = re.compile(r"[a-z]+")
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "nav", "navbar", "menu", "breadcrumb", "breadcrumbs", "header", "masthead",
    "footer", "sidebar", "aside", "widget", "related", "share", "social", "comment", "comments", "reply", "replies", "disqus", "cookie", "cookies", "consent", "notice",
    "newsletter", "subscribe", "signup", "login", "search", "popup", "modal", "pagination", "tags", "legal", "copyright", "alert", "dialog",
}
TEXT_WORDS = {"article", "content", "main", "post", "entry", "body", "story", "text", "prose"}


class Block:
    """A block element: its text pieces and child blocks in order."""

    __slots__ = ("tag", "words", "parent", "depth", "items", "size", "link_size", "tags", "place", "score")

    def __init__(self, tag: str, words: set[str], parent: Block | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.depth = parent.depth + 1 if parent else 0
        self.items: list[str | Block] = []
        self.size = self.link_size = self.place = 0
        self.tags, self.score = 1, 0.0

    @property
    def children(self) -> list[Block]:
        return [x for x in self.items if isinstance(x, Block)]


def parse(html: str) -> list[Block]:
    """All blocks of a page, parents first; the first is the page."""
    top = Block("body", set(), None)
    blocks, open_blocks, links, at = [top], [top], 0, 0

    def text_block(begin: bool) -> Block:
        """The block that text now belongs to; directly in the page, a run of text begins one."""
        if len(open_blocks) > 1:
            return open_blocks[-1]
        if top.items and top.items[-1].tag == LOOSE:
            return top.items[-1]
        if not begin:
            return top
        block = Block(LOOSE, set(), top)
        block.place = len(top.items)
        top.items.append(block)
        blocks.append(block)
        return block

    while at < len(html):
        tag = TAG.search(html, at)
        text = unescape(html[at : tag.start() if tag else len(html)])
        block = text_block(begin=bool(text.strip()))
        if text and block is not top:
            block.items.append(text)
            size = len(text) - text.count(" ")
            block.size += size
            block.link_size += size * (links > 0)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "a":
            links = 0 if tag[1] else 1
        if name in INLINE or name in EMPTY:
            block = text_block(begin=False)
            block.tags += not tag[1]
            if name == "br" and block is not top:
                block.items.append(" ")
            elif name == "hr":
                open_blocks[-1].items.append(Block("hr", set(), open_blocks[-1]))
        elif tag[1]:
            if name in ("html", "body"):
                continue
            depth = next((i for i in range(len(open_blocks) - 1, 0, -1) if open_blocks[i].tag == name), None)
            if depth:
                del open_blocks[depth:]
        elif name in UNSEEN:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in ("html", "body"):
            if open_blocks[-1].tag == "p" or open_blocks[-1].tag in ENDS_WITH_NEXT.get(name, ()):
                open_blocks.pop()
            words = set(ATTRIBUTE_WORD.findall(tag[3].lower())) if tag[3] else set()
            block = Block(name, words, open_blocks[-1])
            block.place = len(open_blocks[-1].items)
            open_blocks[-1].items.append(block)
            open_blocks.append(block)
            blocks.append(block)
            links = 0
    for block in reversed(blocks[1:]):
        for name in ("size", "link_size", "tags"):
            setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    return blocks


def features(blocks: list[Block]) -> list[list[float]]:
    """What is known of each block: density, links, attributes, depth and siblings."""
    total, out, above = max(blocks[0].size, 1), [], {}
    for block in blocks:
        parent = block.parent
        bad, good = bool(block.words & FURNITURE_WORDS), bool(block.words & TEXT_WORDS)
        bad_above, good_above = above.get(id(parent), (False, False))
        above[id(block)] = bad | bad_above | (block.tag in ("nav", "footer", "aside", "form")), good | good_above | (block.tag in ("article", "main"))
        siblings = len(parent.items) if parent else 1
        out.append([
            block.depth, math.log1p(block.size), block.link_size / max(block.size, 1), block.size / block.tags, block.size / total,
            siblings, block.place / siblings, block.size / max(parent.size, 1) if parent else 1.0,
            bad, good, bad_above, good_above, *(block.tag in group for group in TAG_GROUPS),
        ])
    return out


def text_of(page: Block) -> list[str]:
    """The texts of the page's kept blocks (score above 0), in page order, however deep they lie."""
    texts, line, todo = [], [], [iter([*page.items, None])]
    while todo:
        item = next(todo[-1])
        if isinstance(item, str):
            line.append(item)
            continue
        # A block's text ends where another block begins and where it ends itself.
        text = " ".join("".join(line).split())
        if text:
            texts.append(text)
        line = []
        if item is None:
            todo.pop()
        elif item.score > 0:
            todo.append(iter([*item.items, None]))
    return texts
