"""Ids from cached words equal those of encoding the whole text."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from waterline.llm.token_ids import TokenIds

# Made-up fragments that join into texts with unusual spaces, marks, letters and names of special tokens.
PARTS = [" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\0", "\x85", "\x1c", "\u00a0", "\u3000", "\u200b", "the", "Hello",
         "GELD\u0130", "\u0130", "\u00e9", "e\u0301", "\u0301", "\u00df", "\u039f\u0394\u039f\u03a3", "\u03a3", "na\u00efve",
         "don't", "'s", "'", "we'll", ",", ".", "...", "%%%", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "12", "3.5",
         "\u00bd", "\u4e2d\u6587", "\U0001f642", "\U0001f469\u200d\U0001f467", "\u0338", "=", "<", "\u2581", "_", "x_y", "\u00aa",
         "\u00b5"]


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_ids_of_the_whole_text(name, plain):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = plain
    rng = random.Random(name)
    texts = ["", " ", "\n", "a", *["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(20_000)]]
    got = TokenIds(path, plain).encode(texts)
    bad = [t for t, ids, e in zip(texts, got, whole.encode_batch(texts, add_special_tokens=False))
           if array("I", ids).tolist() != e.ids]
    assert not bad, min(bad, key=len)
