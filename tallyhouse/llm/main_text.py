"""The main text of web pages, found by composite text density.

Every block of a page gets its characters per tag, lowered where the characters belong to
links.  The subtree whose children have the highest sum of densities is the article.  The
lowest density on the way from it up to the body is the threshold at which other blocks count
as parts of it too.  What is no text by its markup (menus, forms, notices and the like) is
taken out beforehand, so that a short article beside a long advert is found as well.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..config import table_path

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
# Elements that start a new block of text; all others run on in the text around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul caption option legend""".split())
BREAKS = frozenset(["br", "hr"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
UNSEEN = frozenset("""script style noscript template title iframe object svg math canvas audio video select textarea
    button""".split())
# Elements, and words in a class, id or role, that mark what surrounds an article.
AROUND = frozenset("nav footer aside form dialog menu".split())
AROUND_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent notice notices alert alertdialog popup modal overlay dialog newsletter subscribe signup login
    search sidebar widget widgets complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer
    contentinfo copyright comment comments respond replies disqus related recommended share sharing social toolbar
    """.split())
ARTICLES = frozenset(["article", "main"])
# An open element of the second kind ends where one of the first kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}


class Block:
    """A block element, or the text that lies directly in one beside other blocks."""

    __slots__ = ("tag", "around", "children", "chars", "link_chars", "tags", "link_tags", "density", "sum",
                 "texts", "parent")

    def __init__(self, tag: str, parent: Block | None, around: bool = False):
        self.tag, self.parent, self.around = tag, parent, around
        self.children, self.texts = [], []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.sum = 0.0


class Page(HTMLParser):
    """Builds the blocks of a page.  Like a browser, it closes what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.block = Block("html", None)
        self.open = [("html", self.root)]  # tags and the block that each lies in
        self.links = self.unseen = 0

    def text_block(self) -> Block:
        """Where text goes now: the last run of text in the open block."""
        if not self.block.children or self.block.children[-1].tag:
            self.block.children.append(Block("", self.block))
        return self.block.children[-1]

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            self.unseen += tag not in VOID and tag in UNSEEN
            return
        if tag in BREAKS:
            self.text_block().texts.append("\n")
        if tag in VOID:
            return
        if tag in UNSEEN:
            self.unseen = 1
        elif tag in BLOCKS:
            self.end_left_open(tag)
            self.block = Block(tag, self.block, self.surrounds(tag, attrs))
            self.block.parent.children.append(self.block)
        else:
            run = self.text_block()
            run.tags += 1
            if tag == "a":
                self.links += 1
                run.link_tags += 1
        if tag not in UNSEEN:
            self.open.append((tag, self.block))

    def surrounds(self, tag: str, attrs: list) -> bool:
        if tag in AROUND:
            return True
        words = {w for name, value in attrs if name in ("class", "id", "role") and value
                 for w in re.split(r"[^a-z0-9]+", value.lower())}
        if tag == "header" or "header" in words:  # an article's own header belongs to it
            return not any(t in ARTICLES for t, _ in self.open)
        return not words.isdisjoint(AROUND_WORDS) and tag not in ("html", "body", "main")

    def end_left_open(self, tag: str) -> None:
        ended = ENDS.get(tag, ())
        for name, _ in reversed(self.open):
            if name == "p" or name in ended:
                self.end(name)
                if name == "p":
                    continue
                return
            if name in BLOCKS:
                return

    def end(self, tag: str) -> None:
        while self.open[-1][0] != tag:
            self.pop()
        self.pop()

    def pop(self) -> None:
        tag, block = self.open.pop()
        if tag == "a":
            self.links -= 1
        if tag in BLOCKS:
            self.block = block.parent

    def handle_endtag(self, tag):
        if self.unseen:
            self.unseen -= tag in UNSEEN
            return
        for name, _ in reversed(self.open[1:]):
            if name == tag:
                return self.end(tag)
            if name in BLOCKS and tag not in BLOCKS:
                return None  # a text element does not end beyond its block

    def handle_data(self, data):
        if self.unseen:
            return
        run = self.text_block()
        run.texts.append(data)
        size = len(data.strip(WHITE))
        run.chars += size
        if self.links:
            run.link_chars += size


def in_page_order(root: Block) -> list[Block]:
    """All blocks below ``root`` but those around the article, parents first."""
    found, waiting = [], [root]
    while waiting:
        block = waiting.pop()
        found.append(block)
        waiting += reversed(block.children)
    holds_article = set()
    for block in reversed(found):
        if block.tag in ARTICLES or block.tag == "h1" or id(block) in holds_article:
            holds_article.add(id(block.parent))
    kept, gone = [], set()
    for block in found:
        wrapper = id(block) in holds_article and block.tag in ("div", "section", "form", "td")
        if id(block.parent) in gone or (block.around and not wrapper):
            gone.add(id(block))
        else:
            kept.append(block)
    return kept


def measure(blocks: list[Block]) -> None:
    """Composite text density of every block and the sum over its children."""
    for block in reversed(blocks):
        if up := block.parent:
            up.chars, up.link_chars = up.chars + block.chars, up.link_chars + block.link_chars
            up.tags, up.link_tags = up.tags + block.tags, up.link_tags + block.link_tags
    linked = blocks[0].link_chars / max(blocks[0].chars, 1)
    for block in reversed(blocks):
        chars, links = block.chars, block.link_chars
        if chars:
            base = log(chars / max(chars - links, 1) * links + linked * chars + e)
            share = chars / max(links, 1) * block.tags / max(block.link_tags, 1)
            block.density = chars / block.tags * log(max(share, 1)) / log(max(base, 1 + 1e-9))
        block.sum = block.sum or block.density  # a run of text has no children
        if block.parent:
            block.parent.sum += block.density


def article_blocks(blocks: list[Block]) -> set[int]:
    """The blocks, by identity, whose whole text belongs to the article."""
    best = max(blocks, key=lambda b: b.sum)  # of equal ones the outermost
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(b.density for b in path)
    article = next((b for b in path if b.tag in ARTICLES), best)
    chosen, dense = {id(article)}, {id(b) for b in path}
    for block in blocks:
        if id(block.parent) in chosen:
            chosen.add(id(block))
        elif id(block.parent) in dense and id(block) not in dense and block.density >= threshold:
            chosen.add(id(block))
    return chosen


def extract(html: str | None) -> str:
    """The main text of one page, its blocks joined by one space; empty if there is none."""
    page = Page()
    page.feed(html or "")
    page.close()
    blocks = in_page_order(page.root)
    measure(blocks)
    if not blocks[0].chars:
        return ""
    chosen = article_blocks(blocks)
    text = "\n".join("".join(b.texts) for b in blocks if b.texts and id(b) in chosen)
    return re.sub(f"[{WHITE}]+", " ", text).strip(" ")


@pandas_udf(StringType())
def main_text(html: pd.Series) -> pd.Series:
    """The main text of each page; null and empty pages have an empty one."""
    return html.map(extract)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the table ``pages``: page_id, url, text and n_chars."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
