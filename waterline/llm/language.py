"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds its
letters' vectors, each rotated by its place, by multiplication; a text's vector
is the sum over its trigrams, a language's profile that over its texts.  The
profile with the largest cosine names the language.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from waterline.llm.letters import MARK, SPACE, coded, letter_table, text_slices

DIMENSIONS = 1024
#: Texts learned from in each language, by smallest hash of their id.
TRAINING_DOCUMENTS = 4000
#: Trigrams whose vectors are added up at once.
TRIGRAMS_AT_ONCE = 8192
#: Steps in which the share of a language's texts to learn from is counted.
PLACES = 2**20
UNKNOWN = "und"

_LETTERS = letter_table(lambda c: ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) * 7 % 37)
_LETTERS[_LETTERS == MARK] = SPACE


def text_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One number per trigram of all texts, with two spaces around each text, and where each text's trigrams start (and end).

    Three spaces in a row are 0.
    """
    codes, starts = coded([text + " " for text in texts], _LETTERS)
    wide = np.concatenate(([0], codes, [0])).astype(np.int32)
    return wide[:-2] << 12 | wide[1:-1] << 6 | wide[2:], starts - 1


def trigram_vectors(trigrams: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The bound vector of each trigram; a space has a vector too."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (64, dimensions))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return first[trigrams >> 12] * second[trigrams >> 6 & 63] * letters[trigrams & 63]


def bundled(counts: Callable[[int, int], np.ndarray], trigrams: np.ndarray) -> np.ndarray:
    """The sum of all trigrams' vectors for each row of counts; ``counts(a, b)`` has the columns from a to b."""
    return sum(counts(a, a + TRIGRAMS_AT_ONCE) @ trigram_vectors(trigrams[a:a + TRIGRAMS_AT_ONCE])
               for a in range(0, max(len(trigrams), 1), TRIGRAMS_AT_ONCE))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Profiles:
    """Per language the unit vector of its profile."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   most: int = TRAINING_DOCUMENTS) -> Profiles:
    """Profiles of the languages in ``labelled``, from about ``most`` documents of each, or all it has.

    Rows without id, text or language teach nothing; repeated rows count again, other columns play no part.
    """
    usable = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("id"), F.lit(PLACES))
    texts = (usable.join(F.broadcast(sizes), "lang").where(place * F.col("n") < most * PLACES).select("lang", "text"))

    def run(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, run_texts in text_slices(batch.column(1)):
                trigrams, starts = text_trigrams(run_texts)
                names, which = np.unique(langs[first:first + len(run_texts)], return_inverse=True)
                keys, counts = np.unique(np.repeat(which, np.diff(starts)) << 18 | trigrams[:starts[-1]], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(names[keys >> 18].tolist(), pa.string()),
                    "trigram": pa.array(keys & 0x3FFFF, pa.int32()), "n": pa.array(counts, pa.int64())})

    counts = (texts.mapInArrow(run, "lang string, trigram int, n long").where("trigram != 0")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    trigrams = np.sort(counts["trigram"].unique()).astype(np.int64)
    table = np.zeros((len(languages), len(trigrams)), np.float32)
    table[np.searchsorted(languages, counts["lang"]), np.searchsorted(trigrams, counts["trigram"])] = counts["n"]
    return Profiles(languages, _unit(bundled(lambda a, b: table[:, a:b], trigrams)))


def _predict(profiles: Profiles) -> Callable:
    column = np.zeros(1 << 18, np.int64)

    def cosines(found: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Of the texts whose trigrams lie between the cuts with each profile."""
        found, text = found[cuts[0]:cuts[-1]], np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        trigrams = np.flatnonzero(np.bincount(found, minlength=1 << 18))
        column[trigrams] = np.arange(len(trigrams))
        counts = np.bincount(text * len(trigrams) + column[found], minlength=(len(cuts) - 1) * len(trigrams))
        counts = counts.reshape(-1, len(trigrams)).astype(np.float32)
        counts[:, trigrams == 0] = 0
        return _unit(bundled(lambda a, b: counts[:, a:b], trigrams)) @ profiles.vectors.T

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                found, starts = text_trigrams(texts)
                langs, scores = [], []
                for low in range(0, len(texts), 256):
                    cuts = starts[low:low + 257]
                    near = cosines(found, cuts) if profiles.languages else np.zeros((len(cuts) - 1, 1))
                    for row, best in enumerate(near.argmax(1)):
                        known = profiles.languages and found[cuts[row]:cuts[row + 1]].any()
                        langs.append(profiles.languages[best] if known else UNKNOWN)
                        scores.append(float(np.clip(near[row, best], 0, 1)) if known else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(langs, pa.string()),
                     pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row from its whole text; score is the cosine, 0 to 1.

    Texts that are null or have no letter are UNKNOWN with score 0.  Ties go to the first language by name.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_predict(profiles), "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
