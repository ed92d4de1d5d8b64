"""Spelling variants against a comparison of all pairs of words (all words are made up)."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from waterline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    form = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None)
            for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    rng, words = random.Random(5), {}
    while len(words) < 700:
        word = "".join(rng.choices("abcé" if rng.random() < 0.7 else "lnorstÿ÷", k=rng.randint(4, 9)))
        words[word] = int(1.6 ** rng.randint(0, 14))
    return words | {"x" * 300: 4, "x" * 299 + "y": 9, "x" * 301: 20}


@pytest.mark.parametrize("cell_words", [50_000, 40])
def test_variants_equal_all_pairs(spark, counts, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.group_variants(words).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == variants(counts)


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.word_counts(empty)).collect() == []


def test_words_lose_letters_by_checksum(spark):
    texts = ["The thé THÉ cat, dog2cat ×x", None, "", "a" * 70_000, "the cat " * 500]
    rows = [(i, t, 1) for i, t in enumerate([*texts, *["brown fox jumps over lazy dogs"] * 40])] + [(None, "the cat", 2)]
    want: Counter[str] = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            want[word if h % 7 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    del want[""]
    got = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string, n long"), drop_one_in=7)
    assert {r.word: r.n for r in got.collect()} == want


def test_boxes_within_a_distance_hold_all_near_points():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (500, spelling.COUNTERS)).astype(np.int16)
    tree = spelling.Tree(points, 8)
    assert sorted(np.concatenate(tree.leaves).tolist()) == list(range(500))
    changed = points.copy()
    changed[np.arange(500), rng.integers(0, spelling.COUNTERS, 500)] += 1
    found = {(row, place) for leaf, rows in tree.boxes_within(changed, 1) for row in rows.tolist()
             for place in tree.leaves[leaf].tolist()}
    assert {(i, i) for i in range(500)} <= found
    assert sum(1 for _, rows in tree.boxes_within(points, 0) for _ in rows) == 500
