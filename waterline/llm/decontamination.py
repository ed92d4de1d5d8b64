"""Removal of documents that contain benchmark items, exact or slightly edited.

An item of L characters may differ in one character of every CHARS_PER_EDIT.
Cut into one piece more than the edits allowed, one piece survives unchanged,
so documents are searched for all pieces at once; each hit is verified by the
bit-parallel edit distance of the whole item against the text around it.
Items under MIN_CHARS must occur unchanged, as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHARS_PER_EDIT = 20
MIN_CHARS = 30
#: Words from which a shorter item is searched for; fewer words are found in many texts by chance.
MIN_WORDS = 4
BLOCK_CHARS = 4_000_000
_MARKS = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def plain(text: str | None) -> str:
    """Lower-cased words joined by one space, one character per UTF-8 byte; ASCII marks count as spaces."""
    return b" ".join((text or "").lower().encode().translate(_MARKS).split()).decode("latin-1")


def best_match(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends (Myers)."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | down
        equal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(equal | up) & full, up & equal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if score < best:
            best, end = score, j
    return best, end


def edits_allowed(item: str) -> int:
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, pieces = items, {}
        for k, (_, item) in enumerate(items):
            n = edits_allowed(item) + 1
            cuts = [len(item) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item[a:b], []).append((k, b))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, places)
        self.search.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """{item number: (edits, start, end)} with the closest match of each item found."""
        found: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for last, places in self.search.iter(text):
            for k, inside in places:
                item, start = self.items[k][1], last + 1 - inside
                budget = edits_allowed(item)
                if (k, start) in tried or k in found and found[k][0] == 0:
                    continue
                tried.add((k, start))
                if len(item) < MIN_CHARS and f" {item} " != f" {text} "[start:start + len(item) + 2]:
                    continue
                if text.startswith(item, max(0, start)) and start >= 0:
                    found[k] = 0, start, start + len(item)
                    continue
                a = max(0, start - budget)
                edits, end = best_match(item, text[a:start + len(item) + budget])
                if edits <= budget and (k not in found or edits < found[k][0]):
                    found[k] = edits, a + max(0, end - len(item)), a + end
        return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items, plain and ordered by id, in blocks of bounded size."""
    block, size = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(item_col, text_col).orderBy(item_col, text_col)
    for name, text in rows.toLocalIterator():
        if len(item := plain(text)) >= MIN_CHARS or item.count(" ") >= MIN_WORDS - 1:
            if block and size + len(item) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((name, item))
            size += len(item)
    if block:
        yield block


def _spans(text: str, part: str, start: int, end: int) -> tuple[int, int]:
    """Where the words between two places of the plain form stand in the text."""
    raw = text.lower().encode()
    first, last = part.count(" ", 0, start), part.count(" ", 0, end)
    words = [m.span() for i, m in enumerate(_WORD.finditer(raw.translate(_MARKS))) if i in (first, last)]
    return len(raw[:words[0][0]].decode(errors="ignore")), len(raw[:words[-1][1]].decode(errors="ignore"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits, start, end): each benchmark item found in each document, at its closest match.

    Case, ASCII marks and white space don't count.  ``start`` and ``end`` are character positions of the
    lower-cased text.  Items under both MIN_CHARS characters and MIN_WORDS words match nothing, nor do null texts.
    """
    spark = docs.sparkSession
    schema = "id long, item_id long, edits int, start long, end long"
    found = spark.createDataFrame([], schema)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    for items in _blocks(benchmark, item_col, item_text_col):
        def run(batches, items=items):
            search = ItemSearch(items)
            for batch in batches:
                rows = []
                for name, text in zip(batch.column(0), batch.column(1)):
                    part = plain(text.as_py())
                    for k, (edits, start, end) in search.find(part).items():
                        rows.append((name.as_py(), items[k][0], edits, *_spans(text.as_py(), part, start, end)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                        (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["id", "item_id", "edits", "start", "end"])
        found = found.union(texts.mapInArrow(run, schema))
    return found.withColumnRenamed("id", id_col)


def _clean(items: list[tuple[int, str]], column: int) -> Callable:
    def run(batches):
        search = ItemSearch(items)
        for batch in batches:
            yield batch.filter(pa.array([not search.find(plain(text.as_py())) for text in batch.column(column)],
                                        pa.bool_()))
    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; the others stay unchanged, null texts too."""
    for items in _blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(_clean(items, docs.columns.index(text_col)), docs.schema)
    return docs
