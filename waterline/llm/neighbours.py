"""Approximate nearest neighbours by inner product on a neighbour graph.

Distinct vectors are dealt into blocks of bounded size, each with a graph of
its own.  The graphs grow by NN-descent: in each round a vector's neighbours
are brought together by a join and introduced to each other, and everyone keeps
the nearest it has met.  A query walks greedily through the graph of every
block, and the best of all blocks are its answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from waterline.llm.stored import stored

BLOCK_VECTORS = 8000
QUERIES_TOGETHER = 1000
NEIGHBOURS = 16
ROUNDS = 4
BEAM = 192
INTRODUCED = 6


def _vectors(batches):
    """(vec_id, vector) of usable vectors as 32-bit floats."""
    for batch in batches:
        ids, found = [], []
        for name, value in zip(batch.column(0), batch.column(1)):
            value = value.as_py()
            if name.is_valid and value and None not in value:
                vector = np.array(value, np.float64)
                if np.isfinite(vector).all() and vector.any():
                    ids.append(name.as_py())
                    found.append((vector.astype(np.float32) + np.float32(0)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["vec_id", "vector"])


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all norms equal, so that near means a large inner product."""
    return np.hstack((x, np.sqrt(np.maximum(longest ** 2 - (x.astype(np.float64) ** 2).sum(1), 0))[:, None])).astype(np.float32)


def _introduce(longest: float) -> Callable:
    """For each gathering of vectors, who met whom: the INTRODUCED nearest of each."""
    def run(batches):
        for batch in batches:
            out = []
            for nodes, vectors in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(nodes) < 2:
                    continue
                x = _lifted(np.frombuffer(b"".join(vectors), np.float32).reshape(len(nodes), -1), longest)
                near = x @ x.T
                np.fill_diagonal(near, -np.inf)
                k = min(INTRODUCED, len(nodes) - 1)
                best, names = np.argpartition(-near, k - 1, axis=1)[:, :k], np.array(nodes)
                out.append((np.repeat(names, k), names[best].ravel(), np.take_along_axis(near, best, 1).ravel()))
            if out:
                a, b, near = (np.concatenate(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                                  pa.array(near, pa.float32())], ["node", "other", "near"])
    return run


def neighbour_graph(nodes: DataFrame, longest: float) -> DataFrame:
    """(node, others): up to NEIGHBOURS near vectors of the same block for each row (block, node, vector)."""
    met = "node long, other long, near float"

    def gathered(places: DataFrame) -> DataFrame:
        """Introduce all vectors that were sent to the same place."""
        return (places.groupBy("place").agg(F.collect_list(F.struct("node", "vector")).alias("all"))
                .select("all.node", "all.vector").mapInArrow(_introduce(longest), met))

    def nearest(meetings: DataFrame) -> DataFrame:
        """Each node's nearest, as an array of bounded length."""
        order = Window.partitionBy("node").orderBy(F.desc("near"), "other")
        return (meetings.groupBy("node", "other").agg(F.max("near").alias("near"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS))

    tables = F.explode(F.sequence(F.lit(0), F.lit(3))).alias("table")
    rooms = F.lit(BLOCK_VECTORS // (2 * NEIGHBOURS))
    start = (nodes.select("block", "node", "vector", tables)
             .withColumn("place", F.struct("block", "table", F.pmod(F.xxhash64("node", "table"), rooms))))
    edges = stored(nearest(gathered(start)), "graph")
    for _ in range(ROUNDS):
        reverse = Window.partitionBy("place").orderBy(F.xxhash64("node", "place"))
        back = (edges.select(F.col("other").alias("place"), "node").withColumn("n", F.row_number().over(reverse))
                .where(F.col("n") <= NEIGHBOURS).select("place", "node"))
        together = (edges.select(F.col("node").alias("place"), F.col("other").alias("node")).union(back)
                    .union(nodes.select(F.col("node").alias("place"), "node")).distinct())
        meetings = gathered(together.join(nodes.select("node", "vector"), "node"))
        edges = stored(nearest(meetings.union(edges.select("node", "other", "near"))), "graph")
    return edges.groupBy("node").agg(F.collect_list("other").alias("others"))


def greedy_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` with the largest inner products found for each query, and these products, best first.

    ``links`` has each row's neighbours, -1 for none.  Each step follows the links of the best few rows not yet followed.
    """
    starts = np.linspace(0, len(x) - 1, min(len(x), BEAM), dtype=np.int64)
    rows, products = [], []
    for q in queries:
        seen = np.zeros(len(x) + 1, bool)
        seen[starts] = seen[-1] = True
        beam, near = starts, x[starts] @ q
        followed = np.zeros(len(beam), bool)
        while True:
            order = np.argsort(-near, kind="stable")[:BEAM]
            beam, near, followed = beam[order], near[order], followed[order]
            if not len(going := np.flatnonzero(~followed)[:BEAM // 6]):
                break
            followed[going] = True
            new = np.unique(links[beam[going]])
            new = new[~seen[new]]
            seen[new] = True
            beam, near = np.concatenate((beam, new)), np.concatenate((near, x[new] @ q))
            followed = np.concatenate((followed, np.zeros(len(new), bool)))
        exact = x[beam].astype(np.float64) @ q.astype(np.float64)
        order = np.argsort(-exact, kind="stable")[:k]
        rows.append(beam[order])
        products.append(exact[order])
    return rows, products


def _search(k: int) -> Callable:
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        names, x = index["node"].to_numpy(), None
        asked, found, scores = [], [], []
        if len(index) and len(queries):
            x = _matrix(index["vector"])
            links = np.full((len(x), 2 * NEIGHBOURS), -1)
            place = {n: i for i, n in enumerate(names.tolist())}
            for i, others in enumerate(index["others"].to_pylist()):
                for j in (place[o] for o in others or []):
                    for a, b in ((i, j), (j, i)):
                        free = np.flatnonzero(links[a] < 0)
                        if len(free) and b not in links[a]:
                            links[a, free[0]] = b
            rows, products = greedy_search(x, links, _matrix(queries["query"]), k)
            for name, row, product in zip(queries["query_id"].to_pylist(), rows, products):
                asked += [name] * len(row)
                found += names[row].tolist()
                scores += product.tolist()
        return pa.table({"query_id": pa.array(asked, pa.int64()), "node": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.float64())})
    return run


def _each(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query: (query_id, rank, vec_id, score).

    ``queries`` holds ids of rows of ``vectors``; a row never finds itself.  Equal scores go to the
    smaller id.  Vectors that are null, zero or of another length than the most frequent one, or hold
    null or non-finite components, take no part.  Equal vectors are one node of the graph.
    """
    usable = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                                   F.col(vector_col).cast("array<double>").alias("v"))
                    .mapInArrow(_vectors, "vec_id long, vector binary"), "vectors")
    widths = usable.groupBy(F.octet_length("vector").alias("w")).count().orderBy(F.desc("count"), "w").limit(1).collect()
    usable = usable.where(F.octet_length("vector") == (widths[0].w if widths else 0))
    named = usable.groupBy("vector").agg(F.min("vec_id").alias("node"))
    n = named.count()
    blocks = max(1, -(-n // BLOCK_VECTORS))
    nodes = stored(named.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks))), "nodes")
    members = usable.join(nodes, "vector").select("node", "vec_id")
    first = Window.partitionBy("node").orderBy("vec_id")
    members = stored(members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1), "members")

    def norms(batches):
        for batch in batches:
            if len(batch):
                longest = np.sqrt((_matrix(batch.column(0)).astype(np.float64) ** 2).sum(1).max())
                yield pa.RecordBatch.from_pydict({"norm": [float(longest)]})

    longest = nodes.select("vector").mapInArrow(norms, "norm double").agg(F.max("norm")).first()[0] or 0.0
    graph = nodes.join(neighbour_graph(nodes, longest), "node", "left")
    asked = (usable.join(queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id")
             .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")))
    chunks = max(1, -(-asked.count() // QUERIES_TOGETHER))
    index = graph.select("*", _each(chunks).alias("chunk")).select("block", "chunk", "node", "vector", "others")
    asking = (asked.withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)))
              .select("*", _each(blocks).alias("block")).select("block", "chunk", "query_id", "query"))
    found = stored(index.groupBy("block", "chunk").cogroup(asking.groupBy("block", "chunk"))
                   .applyInArrow(_search(k + 1), "query_id long, node long, score double"), "found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    near = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.join(members.select("node", "vec_id"), "node").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))
