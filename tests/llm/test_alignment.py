"""Token alignment against encoding each text whole and cutting it at common token ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from waterline.llm import alignment

# Made-up fragments, some of which one tokenizer can't spell or which look like special tokens.
PARTS = ["The", " naïve", " Überraschung", " ", "  ", "\n", "\n\n", "\t", "\0", " 3.14", "...", "%%%", "<|endoftext|>", "<s>", "<0x41>",
         "中文", "\U0001f642", " don't", "é", " antidisestablishmentarianism", " zzqx", " "]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, a, b, bytes_a):
    """Groups of ids between the places where both sides end a token, found on the whole text."""
    whole = (" " + text).encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled = ([bytes_a[i] for i in ids[0]],
               [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                for i in ids[1]])
    if not text or any(b"".join(s) != whole for s in spelled):
        return []
    ends = [[sum(map(len, s[:i + 1])) for i in range(len(s))] for s in spelled]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(ids[k], ends[k]) if low < e <= high] for k in (0, 1))
            for low, high in zip([0, *cuts], cuts)]


def test_alignment_equals_whole_texts(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 50)
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    byte = alignment._byte_alphabet()
    bytes_a = {i: bytes(byte[c] for c in piece) for piece, i in a.get_vocab(with_added_tokens=False).items()}
    rng = random.Random(8)
    texts = [None, "", " ", "\n", "\nThe", " \n The ", "the ▁ cat", "the cat\n", "the cat", "the cat", "\n\nA", "a" * 3000,
             *["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(400)]]
    found = [groups_of(t or "", a, b, bytes_a) for t in texts]
    links = [Counter((x, y) for one, other in groups for x in one for y in other) for groups in found]
    docs = Counter(pair for own in links for pair in own)
    highest: dict[int, int] = {}
    for (x, _), n in docs.items():
        highest[x] = max(n, highest.get(x, 0))
    want = []
    for i, (groups, own) in enumerate(zip(found, links)):
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), own.total(),
                     sum(n for pair, n in own.items() if docs[pair] == highest[pair[0]]),
                     sum(n * docs[pair] for pair, n in own.items()),
                     hashlib.sha256(line.encode()).hexdigest() if groups else ""))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    got = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n long, pairs string"), *paths)
    bad = [(texts[g[0]], tuple(g), w) for g, w in zip(sorted(got.collect()), want, strict=True) if tuple(g) != w]
    assert not bad, bad[:3]


def test_odd_tables(spark, paths):
    rows = [(None, "the cat"), (3, "the cat"), (3, "the cat")]
    got = alignment.align_tokens(spark.createDataFrame(rows, "doc_id int, text string"), *paths)
    assert [(r.doc_id, r.n_links, r.count_sum) for r in got.collect()].count((3, 2, 6)) == 2 and got.count() == 3
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id int, text string"), *paths).collect() == []
