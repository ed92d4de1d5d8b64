"""Toxicity scores from a support vector machine with a subsequence string kernel.

Words are compared by the triples of letters they share, gaps allowed, so an
insult with letters inserted or marks between them stays close to itself.
The kernel is approximated on landmark words (Nystroem).  As the machine is then linear
in the triples, its decision folds into one table of triple weights, and a whole
corpus is scored by table lookups.  The strongest word of a document and the
share of insulting ones give its score.

Which words of a toxic text are the insults isn't labelled.  A word counts as
one for training if sentences of toxic documents hold it and clean ones hardly do.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from waterline.llm.letters import MARK, SPACE, coded, folded, letter_table, text_slices

#: Labelled documents learned from, of each label, by smallest hash of their id.
TRAINING_DOCUMENTS = 3000
LANDMARKS = 800
WORDS_LEARNED = 20_000
WIDEST = 4
DECAY = 0.6
LONGEST = 40
#: A word found only in toxic texts by luck has a probability below exp(-CHANCE).
CHANCE = 9.5

_LETTERS = letter_table(folded)


def _joined(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop marks, and the spaces between letters that stand alone, so that spelt-out words are whole again."""
    keep = codes != MARK
    before = np.concatenate(([0], np.cumsum(keep)))
    codes, starts = codes[keep], before[starts]
    gap = np.concatenate(([True, True], codes == SPACE, [True, True]))
    here = gap[2:-2]
    spelt = here & gap[:-4] & gap[4:] & ~gap[1:-3] & ~gap[3:-1]
    spelt[starts[1:] - 1] = False
    before = np.concatenate(([0], np.cumsum(~spelt)))
    return codes[~spelt], before[starts]


def _triples(codes: np.ndarray):
    """For each width: the places from which no word boundary lies inside it, and the triples of that width."""
    wide = np.concatenate((codes, np.zeros(WIDEST, np.uint8))).astype(np.int32)
    n, inside = len(codes), np.ones(len(codes), bool)
    for width in range(2, WIDEST + 1):
        inside = inside & (wide[width - 1:width - 1 + n] != SPACE)
        yield width, inside, [wide[:n] << 10 | wide[middle:middle + n] << 5 | wide[width:width + n]
                              for middle in range(1, width)]


def word_scores(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's kernel value against the weighted triples, over the word's own norm, and where words start."""
    values = np.zeros(len(codes), np.float32)
    for width, inside, triples in _triples(codes):
        values += sum(weights[t] for t in triples) * (inside * np.float32(DECAY ** (width - 2)))
    first = np.flatnonzero((codes != SPACE) & np.concatenate(([True], codes[:-1] == SPACE)))
    if not len(first):
        return np.zeros(0, np.float32), first
    ends = np.flatnonzero((codes != SPACE) & np.concatenate((codes[1:] == SPACE, [True])))
    begin = np.maximum(first - 1, 0)
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return ((sums[ends + 1] - sums[begin]) / _NORMS[np.minimum(ends - first + 1, LONGEST)]).astype(np.float32), first


def _norm(letters: int) -> float:
    """The norm of a word of so many letters whose triples all differ."""
    return max(1.0, sum((width - 1) * DECAY ** (2 * width - 4) * max(0, letters + 2 - width)
                        for width in range(2, WIDEST + 1))) ** 0.5


_NORMS = np.array([_norm(n) for n in range(LONGEST + 1)])


def _features(words: list[bytes]) -> np.ndarray:
    """Dense triple vectors of words, each of norm about 1."""
    out = np.zeros((len(words), 1 << 15), np.float32)
    for row, word in zip(out, words):
        codes = np.frombuffer(b"\0" + word + b"\0", np.uint8)
        for width, inside, triples in _triples(codes):
            for t in triples:
                np.add.at(row, t[inside & (np.arange(len(codes)) + width < len(codes))], DECAY ** (width - 2))
        row /= _NORMS[min(len(word), LONGEST)]
    return out


def _separate(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float = 1e-6) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss (Newton steps)."""
    w = np.zeros(x.shape[1])
    for _ in range(15):
        square, target = penalty * np.eye(len(w)) * importance.sum(), np.zeros(len(w))
        for i in range(0, len(x), 2000):
            rows, signs = x[i:i + 2000], y[i:i + 2000]
            active = signs * (rows @ w) < 1
            a, rows = (rows[active] * importance[i:i + 2000][active, None]).T, rows[active]
            square += a @ rows
            target += a @ signs[active]
        new = np.linalg.solve(square, target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, drawn a little towards ``usual`` (damped Newton steps)."""
    usual = np.array([3.0, 1.0, 1.0, -3.0])
    w = usual

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - y @ z + 0.1 * ((w - usual) ** 2).sum()

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.2 * (w - usual)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.2 * np.eye(len(w)), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w - step
    return w


@dataclass
class ToxicityModel:
    """Triple weights and bias of the word classifier, and the weights of a document's evidence."""

    weights: np.ndarray
    bias: float
    evidence: np.ndarray

    def document_evidence(self, texts: list[str]) -> np.ndarray:
        """Per text: the strongest word's decision value, log count of insulting words, their share, and 1."""
        codes, starts = _joined(*coded(texts, _LETTERS))
        scores, first = word_scores(codes, self.weights)
        scores = scores + self.bias
        cuts = np.searchsorted(first, starts)
        insults = np.concatenate(([0], np.cumsum(scores > 0)))
        out = np.zeros((len(texts), 4))
        out[:, 3], out[:, 0] = 1, -2
        words = np.diff(cuts)
        filled = np.flatnonzero(words)
        if len(filled):
            out[filled, 0] = np.clip(np.maximum.reduceat(scores, cuts[filled]), -2, 2)
        found = insults[cuts[1:]] - insults[cuts[:-1]]
        out[:, 1], out[:, 2] = np.log1p(found), 10 * np.sqrt(found / np.maximum(words, 1))
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document_evidence(texts) @ self.evidence, -30, 30)))


def _held_words(batches):
    """(word, before, toxic): the distinct words of documents with the word before each, as a checksum.

    Words repeat with their neighbours in copies of a document, but in new company elsewhere.
    """
    for batch in batches:
        labels = batch.column(0).to_pylist()
        for first, texts in text_slices(batch.column(1)):
            codes, starts = _joined(*coded(texts, _LETTERS))
            raw, cuts, held = codes.tobytes(), starts.tolist(), set()
            for toxic, a, b in zip(labels[first:first + len(texts)], cuts, cuts[1:]):
                words = [w for w in raw[a:b].split(b"\0") if w]
                held.update((w, zlib.crc32(v), toxic) for v, w in zip([b"", *words], words) if 2 < len(w) <= LONGEST)
            word, before, toxic = zip(*held) if held else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(before, pa.int64()),
                                              pa.array(toxic, pa.bool_())], ["word", "before", "toxic"])


def _with_insertions(words: list[bytes]) -> list[bytes]:
    """Each word as it is, and with a letter inserted near its middle."""
    luck = np.random.default_rng(3)
    return words + [w[:len(w) // 2] + bytes([luck.integers(1, 27)]) + w[len(w) // 2:] for w in words]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on at most ``most`` labelled documents of each label.

    Rows with a null id, text or label teach nothing.  Without both labels the model scores every text alike.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) > 0).alias("toxic"))
    order = F.xxhash64(id_col)
    chosen = (known.where("toxic").orderBy(order).limit(most)
              .union(known.where("not toxic").orderBy(order).limit(most)).withColumn("judge", F.pmod(order, F.lit(10)) < 4))
    texts = (docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), id_col).select("toxic", "text", "judge").persist())
    held = (texts.where("not judge").select("toxic", "text")
            .mapInArrow(_held_words, "word binary, before long, toxic boolean").distinct()
            .groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")))
    sizes = {r.toxic: r.n for r in texts.where("not judge").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ratio = sizes.get(False, 0) / max(1, sizes.get(True, 0))
    found = [(bytes(r.word), r.bad) for r in held.where((F.col("bad") * np.log1p(ratio).item() > CHANCE)
                                                  & (F.col("good") <= 0.04 * ratio * F.col("bad")))
               .orderBy(F.desc("bad"), "word").limit(WORDS_LEARNED // 10).collect()]
    insults = [word for word, _ in found]
    plain = [bytes(r.word) for r in held.where("good > 0 and good * 4 >= bad").orderBy(F.desc("good"), "word")
             .limit(WORDS_LEARNED // 4).collect()]
    plain += [bytes(r.word) for r in held.where("good > 0 and bad = 0").orderBy(F.xxhash64("word"))
              .limit(WORDS_LEARNED).collect()]
    if not insults or not plain:
        texts.unpersist()
        return ToxicityModel(np.zeros(1 << 15, np.float32), -1.0, np.array([0, 0, 0, -3.0]))
    landmarks = _features(insults[:LANDMARKS // 2] + plain[:LANDMARKS // 4] + plain[-(LANDMARKS // 4):])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-4))
    positive = _with_insertions(insults)
    words = positive + plain
    mapped = np.ones((len(words), len(landmarks) + 1), np.float32)
    for i in range(0, len(words), 200):
        mapped[i:i + 200, :-1] = _features(words[i:i + 200]) @ landmarks.T @ root
    y = np.concatenate((np.ones(len(positive)), -np.ones(len(plain))))
    often = np.tile([n for _, n in found], 2)
    w = _separate(mapped, y, np.concatenate((0.5 * often / often.sum(), np.full(len(plain), 1.0 / len(plain)))))
    model = ToxicityModel((landmarks.T @ (root @ w[:-1])).astype(np.float32), float(w[-1]), np.zeros(4))

    def judged(batches):
        for batch in batches:
            for first, run_texts in text_slices(batch.column(1)):
                found = model.document_evidence(run_texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run_texts)),
                                                  pa.array(found.tolist(), pa.list_(pa.float64()))], ["toxic", "x"])

    rows = texts.where("judge").select("toxic", "text").mapInArrow(judged, "toxic boolean, x array<double>").collect()
    texts.unpersist()
    x, y = np.array([r.x for r in rows]).reshape(-1, 4), np.array([r.toxic for r in rows], float)
    model.evidence = _logistic(x, y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row from its whole text; null texts count as empty."""
    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                scores = model.scores(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(scores), pa.array(scores >= 0.5).cast(pa.int32())],
                    ["id", "score", "predicted"])
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, score double, predicted int").withColumnRenamed("id", id_col))


def _accept(model: ToxicityModel, column: int) -> Callable:
    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(column)):
                yield batch.slice(first, len(texts)).filter(pa.array(model.scores(texts) < 0.5))
    return run


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose score is 0.5 or more; the others stay unchanged."""
    return docs.mapInArrow(_accept(model, docs.columns.index(text_col)), docs.schema)
