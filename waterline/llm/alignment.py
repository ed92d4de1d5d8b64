"""Which tokens of two tokenizers cover the same stretch of text.

The tokens of both are laid over the text's bytes as intervals.  Sorted by start,
a group of intervals ends where the next one starts at or after the furthest end so
far: there both tokenizers end a token.  Every token of one side is linked with
every token of the other side in its group.  Pairs of ids that many documents link
are likely to mean the same.

Both tokenizers end a token before a single space or line feed, so each distinct
word is aligned once per process, and a document is put together from its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from waterline.llm.stored import stored
from waterline.llm.token_ids import cut_words, token_ids

#: Aligned words that a process keeps.
MOST_WORDS = 300_000
#: Characters of text that are aligned at once.
BLOCK_CHARS = 2_000_000
#: Pairs whose counts are broadcast; the counts of all others are joined.
COMMON_PAIRS = 2**17
ALIGNED_SCHEMA = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                  "pairs array<long>, times array<int>")
_ready: dict[tuple[str, str], WordAligner] = {}


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and the number of the group of each in that order.

    Intervals that overlap, directly or through others, share a group.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    return order, np.cumsum(opens) - 1


def _byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _words(text: str) -> list[str | tuple[str]]:
    """The words of a space and ``text``.

    A word follows a space, unless it starts with a line feed.  A first word after more white space is
    a tuple, and tells all of it.  A last space stays with its word.
    """
    if text[:1].isspace():
        first, *rest = cut_words(" " + text)
        words = [(first,), *rest]
    else:
        words = cut_words(text) if text else []
    if len(words) > 1 and not words[-1]:
        words.pop()
        last = words.pop()
        words.append((last[0] + " ",) if isinstance(last, tuple) else last + " ")
    return words


def _spelled(word: str | tuple[str]) -> str:
    return word[0] if isinstance(word, tuple) else word if word[:1] == "\n" else " " + word


class WordAligner:
    """Aligns words of a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = token_ids(path_a, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        byte = _byte_alphabet()
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for piece, name in vocabulary.items():
            self.bytes_a[name] = bytes(byte[c] for c in piece)
        self.bytes_b = [self._piece(i) for i in range(self.b.vocab_size())]
        self.lengths_a, self.lengths_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        self.clear()

    def _piece(self, name: int) -> bytes:
        piece = self.b.id_to_piece(name)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(name) else piece.replace("▁", " ").encode()

    def clear(self) -> None:
        """Forget all words."""
        self.a.clear()
        self.places: dict[str | tuple[str], int] = {}
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.pair_ends, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str | tuple[str]]) -> None:
        """Align the words that are new."""
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if not new:
            return
        texts = [*map(_spelled, new)]
        ids_a = [np.frombuffer(self.a.encode([w[0]])[0] if isinstance(w, tuple) else self.a[w], "<u4").astype(np.int64)
                 for w in new]
        # The model puts a space before each text.  Before a line feed that is a token of its own, as no piece
        # holds a line feed beside other characters.
        ids_b = [np.array(ids[1:] if text[0] == "\n" else ids, np.int64)
                 for text, ids in zip(texts, self.b.encode([text.removeprefix(" ") for text in texts], num_threads=1))]
        for i, text in enumerate(texts):
            spelled = [b"".join(map(table.__getitem__, ids.tolist()))
                       for table, ids in ((self.bytes_a, ids_a[i]), (self.bytes_b, ids_b[i]))]
            if spelled != [text.encode()] * 2:
                ids_a[i] = ids_b[i] = np.zeros(0, np.int64)
        self._add(new, ids_a, ids_b)

    def _add(self, new: list[str | tuple[str]], ids_a: list[np.ndarray], ids_b: list[np.ndarray]) -> None:
        tokens = [np.concatenate(ids) for ids in (ids_a, ids_b)]
        ends = [np.cumsum(lengths[t]) for lengths, t in zip((self.lengths_a, self.lengths_b), tokens)]
        starts = [np.concatenate(([0], e[:-1]))[:len(e)] for e in ends]
        order, group = interval_groups(np.concatenate(starts), np.concatenate(ends))
        of_token = np.empty(len(order), np.int64)
        of_token[order] = group
        group_a, group_b = of_token[:len(tokens[0])], of_token[len(tokens[0]):]
        n = int(group[-1]) + 1 if len(group) else 0
        in_a, in_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)

        # Each token of A meets the tokens of B in its group, which follow each other.
        width, first = in_b[group_a], (np.cumsum(in_b) - in_b)[group_a]
        step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        pairs = np.repeat(tokens[0], width) * len(self.bytes_b) + tokens[1][np.repeat(first, width) + step]

        words_a, words_b = (np.array([*map(len, ids)]) for ids in (ids_a, ids_b))
        word = np.repeat(np.arange(len(new)), words_a)
        opens = np.concatenate(([True], group_a[1:] != group_a[:-1]))[:len(group_a)]
        n_groups = np.bincount(word[opens], minlength=len(new))
        links = np.bincount(word, weights=width, minlength=len(new)).astype(np.int64)
        self.sizes = np.concatenate((self.sizes, np.column_stack((words_a, words_b, n_groups, links))))
        self.pair_ends = np.concatenate((self.pair_ends, self.pair_ends[-1] + np.cumsum(links)))
        self.pairs = np.concatenate((self.pairs, pairs))

        names = [[*map(str, t.tolist())] for t in tokens]
        at_a = at_b = at = 0
        for w, size, count in zip(new, words_a.tolist(), n_groups.tolist()):
            texts = []
            for one, other in zip(in_a[at:at + count].tolist(), in_b[at:at + count].tolist()):
                texts.append(",".join(names[0][at_a:at_a + one]) + "|" + ",".join(names[1][at_b:at_b + other]))
                at_a, at_b = at_a + one, at_b + other
            at += count
            self.places[w] = len(self.groups)
            self.groups.append(";".join(texts) if size else None)

    def align(self, texts: list[str]) -> list:
        """For a space and each text: tokens of A and B, groups, links, digest of the groups, and the distinct
        linked pairs (id of A times the size of B's vocabulary plus id of B) with how often each is linked.

        Texts that are empty, or that the tokens of one side don't spell, have no tokens.
        """
        if len(self.places) > MOST_WORDS:
            self.clear()
        split = [*map(_words, texts)]
        self.learn([w for words in split for w in words])
        places, digests = [], []
        for words in split:
            own = [*map(self.places.__getitem__, words)]
            groups = [*map(self.groups.__getitem__, own)]
            own = [] if None in groups else own
            places.append(own)
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if own else "")
        counts = np.array([*map(len, places)], np.int64)
        flat = np.array([p for own in places for p in own], np.int64)
        doc = np.repeat(np.arange(len(texts)), counts)
        sizes = np.zeros((len(texts), 4), np.int64)
        np.add.at(sizes, doc, self.sizes[flat])

        links = self.sizes[flat, 3]
        step = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        codes = self.pairs[np.repeat(self.pair_ends[flat], links) + step]
        all_pairs = len(self.bytes_a) * len(self.bytes_b)
        keys, times = np.unique(np.repeat(doc, links) * all_pairs + codes, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * all_pairs).astype(np.int32)
        return [*(pa.array(c) for c in sizes.T), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys % all_pairs)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(times.astype(np.int32)))]


def _aligned(path_a: str, path_b: str) -> Callable:
    names = ["row", "id", *(field.split()[0] for field in ALIGNED_SCHEMA.split(", "))]

    def run(batches):
        if (path_a, path_b) not in _ready:
            _ready[path_a, path_b] = WordAligner(path_a, path_b)
        aligner = _ready[path_a, path_b]
        for batch in batches:
            start, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(2), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS or i == len(batch):
                    rows = (column[start:i] for column in batch.columns[:2])
                    yield pa.RecordBatch.from_arrays([*rows, *aligner.align(texts)], names)
                    start, texts, size = i, [], 0
    return run


def pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """(pair, n, best): in how many documents each pair is linked, and whether no pair of its A id is in more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")),
                    "pair-counts").withColumn("id_a", F.floor(F.col("pair") / pieces))
    highest = counts.groupBy("id_a").agg(F.max("n").alias("highest"))
    return counts.join(highest, "id_a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how usual its correspondences are.

    ``path_a`` is a byte-level ``tokenizers`` file, ``path_b`` a ``sentencepiece`` model that starts words with a space;
    special tokens are plain text to both.  Per row of ``docs``: the id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links that are the most usual of their A id in the corpus), count_sum (documents with the same link, summed
    over all links) and groups_sha256 (digest of the groups as ``a1,a2|b1;a3|b2``).  Null and empty texts, and
    those that one side can't spell, have zeros and an empty digest.  Repeated rows count as documents of
    their own.  Other columns play no part, and an empty table gives no rows.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=path_b).vocab_size()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                           F.col(text_col).alias("text"))
    schema = f"row long, id {docs.schema[id_col].dataType.simpleString()}, {ALIGNED_SCHEMA}"
    aligned = stored(numbered.mapInArrow(_aligned(path_a, path_b), schema), "aligned")
    counts = stored(pair_counts(aligned, pieces), "rated-pairs")
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS)
    links = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
             .join(F.broadcast(common), "pair", "left"))
    rare = links.where(F.col("n").isNull()).select("row", "pair", "times").join(counts, "pair")
    usual = (links.where(F.col("n").isNotNull()).unionByName(rare).groupBy("row")
             .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                  F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return (aligned.drop("pairs", "times").join(usual, "row", "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256"))
