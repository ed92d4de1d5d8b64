"""Hashes of words and of word shingles, computed for many texts at once with numpy.

Words are the maximal runs of characters other than space and U+0009 to
U+000D, with A-Z lower-cased.  A word's hash is a polynomial over its bytes,
taken from prefix sums of the whole buffer, so no loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = [np.random.default_rng(seed).integers(1, 2**63, dtype=np.uint64) | np.uint64(1) for seed in range(64)]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

SLICE_BYTES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split a batch's texts into runs of at most ``most`` bytes (one text at least), each with its first row.

    Null texts come as empty.
    """
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    first, size, run = 0, 0, []
    for row, value in enumerate(column):
        value = value.as_py() or b""
        if run and size + len(value) > most:
            yield first, run
            first, size, run = row, 0, []
        run.append(value)
        size += len(value)
    if run:
        yield first, run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, each text's first word (with the end appended), and byte spans.

    Spans count from the start of the texts joined by one line feed.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[_LOWER[data]] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    return hashes, first, starts, ends


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's set of shingles of ``words`` words as sorted 64-bit hashes.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, first, _, _ = word_hashes(texts)
    n = max(0, len(hashes) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for place in range(words):
        rolled += hashes[place:place + n] * _PLACES[place]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            whole = sum((hashes[a + i:a + i + 1] * _PLACES[i] for i in range(b - a)), np.zeros(1, np.uint64))
            sets.append(mixed(whole + np.uint64(b - a)))
        else:
            sets.append(rolled[:0])
    return sets
