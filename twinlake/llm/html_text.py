"""Main text of web pages by the distribution of text over lines.

Markup is stripped and each block element gives a line. A line's weight is the length of
its text, or 0 if it stands in a part that the markup names as something else than the
article, or is mostly links. Weights are summed over a sliding window of lines. Where the
sums surge from nothing, text begins; where they dive to nothing, it ends. The lines
between are kept: of a page that marks no article, those of the heaviest stretch and of
all others within the element that holds it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.llm.words import slices
from twinlake.sources.catalog import read_table

WINDOW = 3                 # lines
DEEPEST = 512              # open elements, as in browsers; those within are taken for part of the last
LINK_SHARE = 0.7           # of a line's text within links, from which it is a menu

# Elements whose content is never shown, and those that start a new line.
HIDDEN = "script style noscript template svg math iframe object canvas title textarea select"
BLOCKS = ("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
          "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
          "th thead tr ul").split()
# Elements that hold something else than the article, and words in class or id that say so.
ASIDE = {"nav", "aside", "footer", "form", "button", "menu", "dialog", "fieldset"}
ASIDE_NAMES = ("ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
               "consent cookie cookies copyright discussion disqus footer login masthead menu modal nav navbar navigation "
               "newsletter notice pager pagination popup promo promotion related reply replies respond share sharing "
               "sidebar signup social sponsor sponsored subscribe subscription toolbar widget")
#: Words that may stand beside those in a name, as in site-footer or related-posts. Names with any
#: other word say something else, as has-sidebar or no-comments do.
PLACES = ("area bar block bottom box button buttons container content entry footer form global header icons inner item items "
          "left link links list main mobile outer page post posts right section site top wrap wrapper")
COMMENTS = "comment comments discussion disqus replies reply respond"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}

_UNSEEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN.split())})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|</?[a-zA-Z][^>]*(?:>|\Z)")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_ASIDE_WORDS, _PLACE_WORDS, _COMMENT_WORDS = [frozenset(x.split()) for x in (ASIDE_NAMES, PLACES, COMMENTS)]


def _aside_words(attributes: str) -> set[str]:
    """The words of class names, ids and roles that name a part beside the article."""
    found: set[str] = set()
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = {w.rstrip("0123456789") for w in re.split("[-_:]+", name)} - {""}
            if words <= _ASIDE_WORDS | _PLACE_WORDS:
                found |= words & _ASIDE_WORDS
    return found


class Line(NamedTuple):
    text: str
    linked: int            # characters within links
    aside: bool
    article: bool
    within: tuple[int, ...]    # elements around the line's own, from the outermost


def page_lines(page: str) -> list[Line]:
    """The lines of text of a page in their order, with what the markup says of them."""
    lines: list[Line] = []
    words: list[str] = []
    linked = 0
    link = False
    article = 0
    aside: list[str] = []  # open elements from the outermost that isn't part of the article
    remarks = False        # that one holds readers' comments, which may be articles of their own
    opened: list[tuple[str, int]] = []                     # open block elements, with where they start
    page = _UNSEEN.sub(" ", page)

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(words)).split()):
            lines.append(Line(text, linked, bool(aside), article > 0, tuple(start for _, start in opened[:-1])))
        words.clear()
        linked = 0

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            words.append(page[at:tag.start()])
            linked += (tag.start() - at) * link
        at = tag.end()
        name = (tag[2] or "").lower()
        closing = tag[1] == "/"
        if name in BLOCKS:
            end_line()
            if closing:
                if any(name == x for x, _ in opened):
                    while opened.pop()[0] != name:
                        pass
            elif name != "hr":
                if opened and (opened[-1][0] == "p" or opened[-1][0] == name == "li"):      # ended by what follows
                    opened.pop()
                if len(opened) < DEEPEST:
                    opened.append((name, tag.start()))
        elif name == "br":
            words.append(" ")
        elif name == "a":
            link = not closing
        if name in ARTICLE:
            article = max(article + (-1 if closing else 1), 0)
            if not closing and not remarks and not any(x in ASIDE for x in aside):
                aside.clear()          # an unclosed notice doesn't swallow the article
        if closing:
            if name in aside:
                while aside.pop() != name:
                    pass
        elif name and name not in VOID and not tag[3].endswith("/"):
            if aside:
                if name in BLOCKS or name == aside[0]:
                    if name != "p" or aside[-1] != "p":   # a paragraph ends the one before it
                        aside.append(name)
            else:
                said = _aside_words(tag[3]) if name not in ("html", "body", *ARTICLE) else set()
                if said or name in ASIDE or name == "header" and not article:
                    aside.append(name)
                    remarks = bool(said & _COMMENT_WORDS)
    words.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page: its lines joined by one line break; empty if it has none."""
    lines = page_lines(page or "")
    marked = any(x.article and not x.aside for x in lines)
    links = [not x.aside and x.linked > LINK_SHARE * len(x.text) for x in lines]
    # Links one below the other are a menu; a single one between other lines is part of the text.
    alone = [0 < i < len(lines) - 1 and not (links[i - 1] or links[i + 1] or lines[i - 1].aside or lines[i + 1].aside) for i in range(len(lines))]
    weights = np.array([0 if x.aside or marked and not x.article or links[i] and not alone[i] and not marked
                        else len(x.text) for i, x in enumerate(lines)], np.int64)
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))       # of the window that ends at each line
    filled = np.concatenate([[False], sums > 0, [False]])
    surge, dive = np.flatnonzero(filled[1:] & ~filled[:-1]), np.flatnonzero(filled[:-1] & ~filled[1:])
    stretches = [[i for i in range(a, min(b, len(lines))) if weights[i]] for a, b in zip(surge, dive)]
    if not marked:
        holder = commonprefix([lines[i].within for i in max(stretches, key=lambda part: weights[part].sum())])
        stretches = [[i for i in part if lines[i].within[:len(holder)] == holder] for part in stretches]
    return "\n".join(lines[i].text for part in stretches for i in part)


def extract(pages: DataFrame, key: str = "page_id", markup: str = "html") -> DataFrame:
    """(key, text) for each row of ``pages``. NULL, empty and text-free pages give an empty
    text; broken markup is read as far as it goes. Repeated rows are extracted each, and
    other columns don't matter."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    kept = ["key", "url"] if "url" in pages.columns else ["key"]
    rows = pages.select(pages[key].alias("key"), *[pages[c] for c in kept[1:]], pages[markup].alias("html"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scan, f"{schema}, text string").withColumnRenamed("key", key)


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
