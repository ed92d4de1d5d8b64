"""Misspelled words and the usual spelling each belongs to.

Words that differ by one inserted, deleted or replaced letter have nearly the same
letters: the counts of their letters differ by two in sum at most.  So the words of
each length lie in a k-d tree over letter counts, and a word looks for its
near words in the few boxes within that distance, among words of its own length and
of one letter more.  What it finds there is compared letter by letter.

The upper part of each tree, grown on a bounded sample, deals the words out to
tasks; below it each task grows its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from waterline.llm.stored import stored

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Letters share this many counters by the last bits of their code, which only brings words nearer.
COUNTERS = 32
#: Words in a box of a task's own tree.
LEAF_WORDS = 128
#: Words of one length that a task gets, about.
CELL_WORDS = 50_000
#: Words of one length on which the upper part of its tree is grown.
SAMPLE_WORDS = 20_000


# Words ---------------------------------------------------------------------------

class _Lowered(dict):
    """Runs of letters in lower case, also as bytes."""

    def __missing__(self, run: str) -> tuple[str, bytes]:
        if len(self) > COUNTED_WORDS:
            self.clear()
        word = run.translate(LOWER)
        self[run] = word, word.encode()
        return self[run]


def _count_words(drop_one_in: int) -> Callable:
    def run(batches):
        lowered, total = _Lowered(), Counter()

        def counted():
            return pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()),
                                               "n": pa.array(total.values(), pa.int64())})

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = zlib.crc32(f"{name}:".encode())
                for letters, n in Counter(LETTER_RUN.findall(text.as_py() or "")).items():
                    word, data = lowered[letters]
                    if drop_one_in and (chance := zlib.crc32(data, start)) % drop_one_in == 0:
                        at = chance % len(word)
                        word = word[:at] + word[at + 1:]
                    total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()
    return run


def word_counts(docs: DataFrame, drop_one_in: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters, in lower case, occurs in all texts.

    With ``drop_one_in``, about one in so many words of a document loses a letter, chosen by a checksum of the
    document's id and the word: known misspellings, to measure how well they are found.  Null texts have no words,
    a null id counts as an empty one, and repeated rows count again.
    """
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return (docs.select(name.alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_count_words(drop_one_in), "word string, n long").where("word != ''")
            .groupBy("word").agg(F.sum("n").alias("n")))


# Trees ---------------------------------------------------------------------------

def letter_counts(words: list[str]) -> np.ndarray:
    """One row of COUNTERS letter counts for each word."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), [*map(len, words)])
    counts = np.bincount(row * COUNTERS + codes % COUNTERS, minlength=len(words) * COUNTERS)
    return np.minimum(counts, 255).reshape(-1, COUNTERS).astype(np.int16)


def letter_marks(points: np.ndarray) -> np.ndarray:
    """Letter counts up to two in 64 bits.  As many bits differ between two words as their counts do in sum, or fewer."""
    return np.packbits(np.hstack((points >= 1, points >= 2)), axis=1).view(np.uint64).ravel()


class Tree:
    """A k-d tree over letter counts.  Its leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_size: float) -> int | tuple:
        """A leaf's number, or (counter, least count on the upper side, lower side, upper side)."""
        if len(rows) > leaf_size:
            own = points[rows]
            shares = np.array([(own >= least).mean(0) for least in (1, 2, 3)])
            least, counter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            upper = own[:, counter] > least
            if 0 < upper.sum() < len(rows):
                return (int(counter), int(least) + 1, self._grow(points, rows[~upper], leaf_size),
                        self._grow(points, rows[upper], leaf_size))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def boxes_within(self, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf whose box lies within ``distance`` of some points: its number and those points' rows."""
        low, high = np.zeros(COUNTERS, np.int16), np.full(COUNTERS, 255, np.int16)
        waiting = [(self.root, np.arange(len(points)), np.zeros(len(points), np.int16), low, high)]
        while waiting:
            node, rows, gone, low, high = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            counter, least, lower, upper = node
            own = points[rows, counter]
            before = np.maximum(np.maximum(low[counter] - own, own - high[counter]), 0)
            for child, bound, value in ((lower, high, least - 1), (upper, low, least)):
                bound = bound.copy()
                bound[counter] = value
                sides = (low, bound) if child is lower else (bound, high)
                now = gone - before + np.maximum(np.maximum(sides[0][counter] - own, own - sides[1][counter]), 0)
                near = now <= distance
                waiting.append((child, rows[near], now[near], *sides))


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each word of ``shorter`` becomes that of ``longer`` by one edit.

    Both have a row of letter codes for each word.  ``longer`` has as many columns, for a replaced letter, or one more.
    """
    width = shorter.shape[1]
    if longer.shape[1] == width:
        return (shorter != longer).sum(1) == 1
    differs = np.column_stack((shorter != longer[:, :width], np.ones(len(shorter), bool)))
    shifted = np.column_stack((np.ones(len(shorter), bool), shorter != longer[:, 1:]))
    # Equal up to some place, and from there on when one letter of the longer word is passed over.
    return differs.argmax(1) >= width - shifted[:, ::-1].argmax(1)


# Search ---------------------------------------------------------------------------

def _letters(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes and letter counts of words of one length."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8).reshape(len(texts), -1), letter_counts(texts)


def _near_words(cell: pa.Table) -> pa.Table:
    """(word, near, near_n) for the words asked about in a cell and the words it holds, and the reverse for longer ones."""
    held, asked = (cell.filter(pc.equal(cell["held"], flag)) for flag in (True, False))
    parts = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]
    if not len(held):
        return parts[0]
    codes, points = _letters(held["word"])
    tree, marks = Tree(points, LEAF_WORDS), letter_marks(points)
    for missing in (0, 1):
        own = asked.filter(pc.equal(pc.utf8_length(asked["word"]), codes.shape[1] - missing))
        if not len(own):
            continue
        letters, places = _letters(own["word"])
        own_marks, pairs = letter_marks(places), []
        for leaf, rows in tree.boxes_within(places, 2 - missing):
            inside = tree.leaves[leaf]
            for some in np.array_split(rows, len(rows) // 8192 + 1):
                differing = np.bitwise_count(own_marks[some][:, None] ^ marks[inside])
                a, b = np.nonzero(differing <= 2 - missing)
                a, b = some[a], inside[b]
                near = one_edit_apart(letters[a], codes[b])
                pairs.append((a[near], b[near]))
        one, other = (table.take(pa.array(np.concatenate(rows))) for table, rows in zip((own, held), zip(*pairs)))
        for word, near in ((one, other), (other, one))[:1 + missing]:
            parts.append(pa.table({"word": word["word"], "near": near["word"], "near_n": near["n"]}))
    return pa.concat_tables(parts)


def _deal(trees: dict[int, Tree]) -> Callable:
    """Rows (size, cell, word, n, held): each word in the cell that holds it and in those it asks."""
    def run(batches):
        for batch in batches:
            lengths = pc.utf8_length(batch.column(0)).to_numpy(zero_copy_only=False)
            for size in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == size))
                points = letter_counts(own.column(0).to_pylist())
                for target, distance, held in ((size, 0, True), (size, 2, False), (size + 1, 1, False)):
                    if target not in trees:
                        continue
                    for cell, rows in trees[target].boxes_within(points, distance):
                        word, n = (column.take(pa.array(rows)) for column in own.columns)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), target)), pa.array(np.full(len(rows), cell)), word, n,
                             pa.array(np.full(len(rows), held))], ["size", "cell", "word", "n", "held"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of the words (word, n) that one inserted, deleted or replaced letter tells apart.

    Each pair is there both ways.  ``words`` holds distinct words of Latin letters (codes below 256).
    """
    sized = words.withColumn("size", F.char_length("word"))
    totals = {r.size: r.n for r in sized.groupBy("size").agg(F.count("*").alias("n")).collect()}
    sample: dict[int, list[str]] = {size: [] for size in totals}
    chance = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) / 1e6
    chosen = [(F.col("size") == size) & (chance < SAMPLE_WORDS / n) for size, n in totals.items() if n > CELL_WORDS]
    for row in sized.where(reduce(or_, chosen, F.lit(False))).select("size", "word").collect():
        sample[row["size"]].append(row.word)
    trees = {size: Tree(letter_counts(own), CELL_WORDS * len(own) / totals[size]) for size, own in sample.items()}
    dealt = words.select("word", "n").mapInArrow(_deal(trees), "size long, cell long, word string, n long, held boolean")
    return dealt.groupBy("size", "cell").applyInArrow(_near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where following forms from a word ends.

    Each round doubles the steps taken.  As forms grow more frequent, no chain returns to its start.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual spelling of each of the distinct words (word, n).

    Words are near if one inserted, deleted or replaced letter tells them apart.  A word's ``form`` is its most
    frequent near word (of equals the first by letter codes) if that occurs at least ``times`` as often (2 or more), else
    null; ``root`` is where following forms ends, the word itself without a form.  ``n_near`` counts its near words
    and ``form_n`` is how often its form occurs.  No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    nearest = (near_words(words).groupBy("word")
               .agg(F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"), F.count("*").alias("n_near")))
    usual = -F.col("best.rarity") >= times * F.col("n")
    formed = stored(words.join(nearest, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.rarity")).alias("form_n")), "forms")
    roots = _roots(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                     "form_n")
