"""Texts as arrays of small letter codes, for models that look at characters."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACE, MARK = 0, 255
SLICE_CHARS = 500_000
#: No letter has this code point or a higher one.
LETTERS_END = 0x33480


def letter_table(code: Callable[[str], int]) -> np.ndarray:
    """Codes of all characters below LETTERS_END and one more for those above: SPACE for white space, MARK for other non-letters, else ``code``."""
    chars = map(chr, range(LETTERS_END + 1))
    return np.array([SPACE if c.isspace() else code(c.lower()[0]) if c.isalpha() else MARK for c in chars], np.uint8)


def folded(char: str) -> int:
    """1 to 26 for a letter whatever its accent, 27 to 31 for all other scripts."""
    base = unicodedata.normalize("NFKD", char)[0]
    return ord(base) - 96 if "a" <= base <= "z" else 27 + ord(char) % 5


def coded(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts with SPACE around each, and where each text starts (with the end appended)."""
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
    return table[np.minimum(points, LETTERS_END)], starts


def text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SLICE_CHARS characters, each with its first row; null texts come as empty."""
    first, size, run = 0, 0, []
    for row, value in enumerate(column):
        run.append(value.as_py() or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield first, run
            first, size, run = row + 1, 0, []
    if run:
        yield first, run
