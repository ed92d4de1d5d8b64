"""Token ids of whole texts from a ``tokenizers`` file, with each distinct word encoded once.

A byte-pair tokenizer splits a text into words before it merges, and a single
space or line feed between two other characters always ends a word.  Cutting
there and keeping the ids of words already seen gives the same ids as encoding
the whole text, several times faster.  Texts in which a special token is spelled
out go to the tokenizer whole.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

MOST_WORDS = 1_000_000
_SPACE_RUN = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)|(?<!\s)(?=\n\S)")
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
_ready: dict[tuple[str, bool], TokenIds] = {}


def cut_words(text: str) -> list[str]:
    """A text's words: all but the first follow a space, unless they start with a line feed.

    Runs of white space stay inside a word, so that the words tell the whole text.
    """
    if _SPACE_RUN.search(text) or text[:1].isspace() or text[-1:].isspace():
        cuts = [0, *[cut.start() for cut in _SINGLE_SPACE.finditer(text)], len(text)]
        words = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        return [words[0], *[word[1:] if word[0] == " " else word for word in words[1:]]]
    return text.replace("\n", " \n").split(" ")


class TokenIds(dict):
    """Encoder of one tokenizer file: words it has met after a space or line feed, and their ids as
    little-endian unsigned 32-bit integers.

    With ``plain`` the names of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        normal = self.tokenizer.normalizer
        self.lowers = normal is not None and normal.normalize_str("A") == "a"
        self.lead = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.bare: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; no special tokens are added."""
        if len(self) > MOST_WORDS:
            self.clear()
        return [self._whole(text) if any(name in text for name in self.special) else self._by_words(text)
                for text in texts]

    def _by_words(self, text: str) -> bytes:
        first, *words = cut_words(text)
        return self._without_space(first) + b"".join(map(self.__getitem__, words))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _without_space(self, word: str) -> bytes:
        """Ids of a word that no space precedes."""
        if word not in self.bare:
            if len(self.bare) > MOST_WORDS:
                self.bare.clear()
            self.bare[word] = self._whole(word)
        return self.bare[word]

    def __missing__(self, word: str) -> bytes:
        """Encode a new word; ASCII letters and the marks after them go apart, as they are never merged."""
        stem = word.rstrip(_MARKS) if word.isascii() else word
        if len(stem) < len(word) and stem[-1:].isalpha():
            ids = self[stem] + self._without_space(word[len(stem):])
        elif word.isascii() and word.isalpha():
            ids = array("I", [t.id for t in self.merge(self.lead + (word.lower() if self.lowers else word))]).tobytes()
        else:
            ids = self._whole(word if word[:1] == "\n" else " " + word)
        self[word] = ids
        return ids


def token_ids(path: str, plain: bool = False) -> TokenIds:
    """This process's encoder of a tokenizer file, kept from task to task."""
    if (path, plain) not in _ready:
        _ready[path, plain] = TokenIds(path, plain)
    return _ready[path, plain]
