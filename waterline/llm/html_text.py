"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides what
it can: blocks in page furniture or among links are boilerplate, long blocks
with enough stop words are text.  The second gives each undecided block, mostly
short ones, the label of the nearest decided block of its part of the page.

A container is furniture by its tag, or by a class that only names some, as ``cookie-notice``.  If such
a name stands beside other words, as in ``has-sidebar``, the container is doubtful: it counts as furniture
if none of its blocks is text by the rules above, or if the page has an article elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LONG_CHARS = 70
STOP_WORD_SHARE = 0.1
LINK_SHARE = 0.5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which will with you
aber als am an auch auf aus bei das dem den der des die durch ein eine einem einen einer es für hat ich im in ist mit
nach nicht noch oder sich sie sind so über um und von war wie wir zu zum zur
au aux avec ce ces dans de des du elle en est et eux il ils je la le les leur mais ne nous on ou par pas plus pour que
qui sa se ses son sont sur un une vous
al como con de del el ella en entre es esta este ha la las lo los más me no para pero por que se ser si sin sobre son su
sus también un una y ya
""".split())

#: No part of a tag runs on past the next "<", so a missing quote or bracket costs no text and little time.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|math)\b[^<>]*(?:/>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>|<[!?/][^<>]*>", re.I | re.S)
_HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_FURNITURE = frozenset("head title nav aside footer form button select textarea dialog menu".split())
_FURNITURE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice popup promo promotion related
replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
_COMMENT_NAMES = frozenset("comment comments disqus replies".split())
_CONTAINERS = frozenset("html body main article section div header ul ol dl table".split()) | _FURNITURE
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote figure figcaption hr "
                                  "address fieldset details summary tbody thead tfoot center".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    """A block's text, the characters of it in links, and where it stands."""

    text: str
    linked: int
    heading: bool
    furniture: bool
    part: int
    in_article: bool
    doubtful: bool

    @property
    def of_links(self) -> bool:
        return self.linked > LINK_SHARE * len(self.text)


def blocks_of(html: str) -> list[Block]:
    """The non-empty blocks of a page in order; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    # Each open container: its tag, whether it is furniture for good, furniture by a name only, its part, in an
    # article, whether the part is doubtful.
    page = ("", False, False, 0, False, False)
    stack: list[tuple[str, bool, bool, int, bool, bool]] = [page]
    opened: Counter[str] = Counter()
    words, linked, parts, links, heading, at = [], 0, 0, 0, False, 0

    def close():
        nonlocal words, linked
        if words:
            text = " ".join(unescape("".join(words)).split())
            if text:
                _, furniture, named, part, article, doubtful = stack[-1]
                blocks.append(Block(text, linked, heading, furniture or named, part, article, doubtful))
        words, linked = [], 0

    for tag in _TAG.finditer(html):
        if tag.start() > at:
            piece = html[at:tag.start()]
            words.append(piece)
            linked += len(piece.strip()) if links else 0
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            links = 0 if tag[2] else 1
        elif name == "br":
            words.append(" ")
        elif name in _BLOCKS:
            close()
            links = 0
            heading = name in _HEADINGS and not tag[2]
            if name not in _CONTAINERS:
                continue
            if tag[2]:
                while opened[name]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
            elif name == "body":
                stack = [page]
                opened.clear()
            elif not tag[4].endswith("/"):
                _, furniture, named, part, article, doubtful = stack[-1]
                hints = _HINT.findall(tag[4]) if tag[4] else []
                words_of = [{n.lower() for n in _NAME.findall(v)} for hint in hints for v in hint.strip("\"'").split()]
                names = {n for own_words in words_of if own_words <= _FURNITURE_NAMES for n in own_words}
                main = name in ("article", "main")
                own = name in _FURNITURE or name == "header" and not article
                hinted = not main and name != "html" and not names.isdisjoint(_FURNITURE_NAMES)
                doubted = not (main or hinted or own) and any(own_words & _FURNITURE_NAMES for own_words in words_of)
                if own or hinted or main or doubted:
                    parts += 1
                    part, doubtful = parts, doubted
                # A wrapper named after its sidebar may hold the article; comments are often articles themselves.
                for_good = furniture or own or hinted and (article or not names.isdisjoint(_COMMENT_NAMES))
                stack.append((name, for_good, hinted or named and not main, part, article or main, doubtful))
                opened[name] += 1
    if at < len(html):
        words.append(html[at:])
    close()
    return blocks


def _first_label(block: Block, among_links: bool) -> bool | None:
    """True for text, False for boilerplate, None if undecided."""
    if block.furniture or block.of_links and among_links:
        return False
    if len(block.text) < LONG_CHARS or block.of_links:
        return None
    words = block.text.lower().split()
    return True if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words) else None


def main_text(html: str | None) -> str:
    """The text blocks of a page, joined by an empty line; "" if there are none."""
    blocks = blocks_of(html or "")
    # Inside an article a link that stands alone is a paragraph; several in a row are a list of links.
    links = [(b.of_links, b.part) for b in blocks]
    first = [_first_label(b, not b.in_article or (True, b.part) in links[max(i - 1, 0):i] + links[i + 1:i + 2])
             for i, b in enumerate(blocks)]
    texts = {b.part for b, label in zip(blocks, first) if label}
    has_article = any(b.in_article and label for b, label in zip(blocks, first))
    first = [False if b.doubtful and (b.part not in texts or has_article and not b.in_article) else label
             for b, label in zip(blocks, first)]
    before, after, last = [], [None] * len(blocks), None
    for i, label in enumerate(first):
        before.append(last)
        last = i if label is not None else last
    last = None
    for i in range(len(blocks) - 1, -1, -1):
        after[i] = last
        last = i if first[i] is not None else last
    kept = []
    for i, (block, label) in enumerate(zip(blocks, first)):
        if label is None:
            near = [j for j in (before[i], after[i]) if j is not None]
            own = [j for j in near if blocks[j].part == block.part]
            if own:
                label = first[min(own, key=lambda j: (block.heading and j < i, abs(j - i), not first[j]))]
            else:
                label = block.in_article or not texts or any(first[j] for j in near)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every row from its whole html; null html gives an empty text.

    Repeated rows come out repeated, rows without an id or url keep null there, an empty table gives no rows, and
    other columns play no part.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])
    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInArrow(run, "id long, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
