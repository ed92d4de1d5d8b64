"""Exact Jaccard join on word shingles by vertical partitioning.

All shingles have one global order: the very common ones last, the others by
hash.  Two sets whose Jaccard similarity reaches the threshold share one of
the first few shingles of that order, which gives the candidates.  The order
is then cut into fragments; each fragment counts the shingles a pair shares
there, and the counts are summed per pair.  Documents with the same set are
one node throughout, so copies cost nothing beyond their first scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from waterline.llm.linking import linked_classes
from waterline.llm.stored import free_name, possibly_in, stored
from waterline.llm.word_hashes import mixed, shingle_sets, slices

FRAGMENT_BITS = 2
#: Most common shingles that are ordered last; 8 bytes each in every task.
COMMON_LIMIT = 200_000
COUNTED_AT_ONCE = 4_000_000
#: 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16


def _node(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles."""
    total = shingles.sum(keepdims=True) + mixed(shingles).sum(keepdims=True) * np.uint64(3) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of shingles falls in each of many bins.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    bins = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for first, texts in slices(batch):
            yield ids[first:first + len(texts)], shingle_sets(texts, words)


def _describe(words: int) -> Callable:
    """Rows (id, node, size, sketch) of documents; for shingles that repeat among many, (null, shingle, -count, null)."""
    def run(batches):
        waiting, n = [], 0

        def repeated():
            values, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_pydict({
                "id": pa.nulls(int(often.sum()), pa.int64()), "node": pa.array(values[often].view(np.int64)),
                "size": pa.array(-counts[often].astype(np.int64)),
                "sketch": pa.nulls(int(often.sum()), pa.list_(pa.int64()))})

        for ids, sets in _sets(batches, words):
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()), "node": pa.array([_node(s) for s in sets], pa.int64()),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "sketch": pa.array([_sketch(s) for s in sets], pa.list_(pa.int64()))})
            waiting.extend(sets)
            n += sum(map(len, sets))
            if n >= COUNTED_AT_ONCE:
                yield repeated()
                waiting, n = [], 0
        if n:
            yield repeated()
    return run


def _first_shingles(words: int, percent: int, common: np.ndarray) -> Callable:
    """Rows (key, node): the shingles of which similar sets share at least one."""
    def run(batches):
        done = set()
        for _, sets in _sets(batches, words):
            keys, nodes, counts = [], [], []
            for s in sets:
                if not len(s) or (node := _node(s)) in done:
                    continue
                done.add(node)
                if len(common):
                    at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    last = common[at] == s
                    ordered = np.concatenate((s[~last], s[last])) if last.any() else s
                else:
                    ordered = s
                n = len(s)
                keys.append(ordered[:n - (percent * n + 99) // 100 + 1])
                nodes.append(node)
                counts.append(len(keys[-1]))
            if keys:
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(np.concatenate(keys).view(np.int64)),
                    "node": pa.array(np.repeat(np.array(nodes, np.int64), counts))})
    return run


def _fragments(words: int) -> Callable:
    """Rows (node, fragment, size, shingles): each set cut where the global order is."""
    def run(batches):
        cuts = (np.arange(1, 2**FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS))
        for _, sets in _sets(batches, words):
            rows = [(_node(s), i, len(s), part.tobytes()) for s in sets if len(s)
                    for i, part in enumerate(np.split(s, np.searchsorted(s, cuts)))]
            if rows:
                node, fragment, size, part = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array(node, pa.int64()), "fragment": pa.array(fragment, pa.int32()),
                    "size": pa.array(size, pa.int64()), "shingles": pa.array(part, pa.binary())})
    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared shingles of each pair in one fragment."""
    for batch in batches:
        a, b, sizes, left, right = batch.columns
        shared = []
        for x, y in zip(left, right):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared.append(int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) and len(y) else 0)
        yield pa.RecordBatch.from_arrays([a, b, sizes, pa.array(shared, pa.int64())], ["a", "b", "sizes", "shared"])


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Classes of documents whose shingle sets are linked by a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id), one row per input row; the component
    is the smallest id that links reach, the row's own included.  A document with
    fewer than ``words`` words has one shingle; null, empty and blank texts have
    none and link with nothing.  Rows with the same text link; other columns are ignored.
    A row without an id links nothing; it takes the class of rows with its very shingles, else null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_describe(words), "id long, node long, size long, sketch array<long>"),
                       "shingle-sets")
    documents = described.where("size >= 0").select("id", "node", "size")
    common = np.sort(np.array(
        [r.node for r in described.where("size < 0").groupBy("node").agg(F.sum("size").alias("seen"))
         .orderBy("seen", "node").limit(COMMON_LIMIT).select("node").toLocalIterator()],
        np.int64).view(np.uint64))

    named = texts.where("id is not null")
    by_key = stored(named.mapInArrow(_first_shingles(words, percent, common), "key long, node long"), "first-shingles")
    repeated = stored(by_key.groupBy("key").count().where("count > 1").select("key"), "repeated-shingles")
    members = stored(possibly_in(by_key, "key", repeated).join(repeated, "key", "left_semi").distinct(),
                     "shared-shingles")
    sketch = [F.col("sketch")[i].alias(f"w{i}") for i in range(SKETCH_WORDS)]
    nodes = stored(possibly_in(described.where("size > 0 and id is not null").select("node", "id", "size", *sketch),
                               "node", members.select("node"))
                   .groupBy("node").agg(F.min("id").alias("id"), F.max("size").alias("size"),
                                        *[F.max(f"w{i}").alias(f"w{i}") for i in range(SKETCH_WORDS)]), "sketches")

    def verify(pairs: DataFrame) -> DataFrame:
        cut = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(2**FRAGMENT_BITS - 1))))
        paired = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        one_each = nodes.select("node", "id").join(paired, "node", "left_semi").select("id")
        near = (possibly_in(named, "id", one_each).join(one_each, "id", "left_semi").select("id", "text")
                .mapInArrow(_fragments(words), "node long, fragment int, size long, shingles binary")
                .dropDuplicates(["node", "fragment"]))
        left, right = (near.select(F.col("node").alias(k), "fragment", F.col("size").alias(f"size_{k}"),
                                    F.col("shingles").alias(f"shingles_{k}")) for k in ("a", "b"))
        both = (cut.join(left, ["a", "fragment"]).join(right, ["b", "fragment"])
                .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "shingles_a", "shingles_b"))
        return (both.mapInArrow(_overlaps, "a long, b long, sizes long, shared long")
                .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("sizes").alias("sizes"))
                .where((100 + percent) * F.col("shared") >= percent * F.col("sizes")))

    details = nodes.select("node", F.struct("size", *[f"w{i}" for i in range(SKETCH_WORDS)]).alias("detail"))

    def compatible(x: Column, y: Column) -> Column:
        """Both sizes, and the shingles known to differ, allow the similarity."""
        differing = sum((F.bit_count(x[f"w{i}"].bitwiseXOR(y[f"w{i}"])) for i in range(SKETCH_WORDS)), F.lit(0))
        return ((100 * F.least(x["size"], y["size"]) >= percent * F.greatest(x["size"], y["size"]))
                & ((100 + percent) * differing <= (100 - percent) * (x["size"] + y["size"])))

    classes = linked_classes(members, details, compatible, verify)
    of_node = documents.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = of_node.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    filled = of_node.where("size > 0").join(smallest, "component").select("id", "size", "component_id")
    empty = of_node.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return filled.union(empty).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def one_of_each_class(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each class only the row with the smallest id stays, unchanged.

    Rows without an id come last in their class.  Rows equal in id and text are reduced to one; rows that
    share only their id are judged apart.
    """
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    keyed = docs.withColumn(row, F.xxhash64(F.col(id_col).isNull(), id_col, F.col(text_col).isNull(), text_col))
    texts = keyed.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = texts.groupBy("row").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    classes = jaccard_classes(texts.select("row", "text"), words, percent, "row", "text")
    firsts = stored(classes.join(named, "row").groupBy("component_id")
                    .agg(F.min(F.struct(F.col("id").isNull(), "id", "row", "n")).alias("first"))
                    .select(F.col("first.row").alias(row), F.col("first.n").alias(copies)), "first-rows")
    kept = keyed.join(firsts, row)
    return (kept.where(F.col(copies) == 1).select(docs.columns)
            .union(kept.where(F.col(copies) > 1).dropDuplicates([row]).select(docs.columns)))
