"""Token files in canonical length-limited Huffman code.

One code, built from the counts of all ids, serves a whole file.  The file is a
Parquet table of blocks; each block can be read alone: it holds whole documents,
their lengths, the position of its first id in the corpus, and the bit offset of
every CHECKPOINT-th id, from which many ids are decoded at once by table lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from waterline.llm.stored import stored
from waterline.llm.token_ids import token_ids

BLOCK_IDS = 250_000
CHECKPOINT = 256
END_ID = 0
BLOCK_SCHEMA = "part int, start long, doc_ids array<long>, lengths array<long>, payload binary"


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Optimal code lengths of at most ``most`` bits for symbols with these positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels, merged = [], weights
    for _ in range(most - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((weights, pairs))
        place = np.argsort(both, kind="stable")
        levels.append(place < n)
        merged = both[place]
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for single in reversed(levels):
        own = int(single[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    lengths[:take] += 1
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Code:
    """A canonical code: symbols sorted by length, then id, take consecutive codewords."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols, self.lengths = symbols[order].astype(np.uint32), lengths[order].astype(np.uint64)
        self.bits = int(lengths.max(initial=1))
        widths = np.uint64(1) << (np.uint64(self.bits) - self.lengths)
        self.words = (np.cumsum(widths, dtype=np.uint64) - widths) >> (np.uint64(self.bits) - self.lengths)
        self.widths = widths.astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of every CHECKPOINT-th id, and the packed code with room for one read beyond it."""
        top = int(self.symbols.max(initial=0)) + 1
        word, length = np.zeros(top, np.uint64), np.zeros(top, np.uint64)
        word[self.symbols], length[self.symbols] = self.words, self.lengths
        length = length[ids]
        end = np.cumsum(length, dtype=np.uint64)
        at = end - length
        cells = np.zeros(int(end[-1] if len(end) else 0) // 32 + 3, np.uint64)
        shifted = word[ids] << (np.uint64(64) - length - (at & np.uint64(31)))
        cell = (at >> np.uint64(5)).astype(np.int64)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(first):
            cells[cell[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
            cells[cell[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return at[::CHECKPOINT], cells.astype(">u4").tobytes()

    def table(self) -> np.ndarray:
        """For each bit pattern of the longest code: symbol * 32 + length."""
        entries = self.symbols.astype(np.int64) * 32 + self.lengths.astype(np.int64)
        return np.repeat(entries, self.widths)


def decode(table: np.ndarray, bits: int, offsets: np.ndarray, packed: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block, one id per step from all checkpoints at once."""
    cells = np.frombuffer(packed, ">u4").astype(np.uint64)
    pairs = (cells[:-1] << np.uint64(32)) | cells[1:]
    out = np.zeros((CHECKPOINT, len(offsets)), np.uint32)
    at, table = offsets.astype(np.int64), np.append(table, np.zeros(2**bits - len(table), np.int64))
    for step in range(min(CHECKPOINT, n)):
        if step == (n - 1) % CHECKPOINT + 1:
            at = at[:-1]
        window = pairs[at >> 5] >> (64 - bits - (at & 31)).astype(np.uint64)
        entry = table[(window & np.uint64(2**bits - 1)).astype(np.int64)]
        out[step, :len(at)] = entry >> 5
        at = at + (entry & 31)
    return out.T.reshape(-1)[:n]


def _tokenize(path: str, end_id: int) -> Callable:
    """Blocks of consecutive documents with plain ids; ``start`` counts within the partition."""
    def run(batches):
        encoder, part = token_ids(path), TaskContext.get().partitionId()
        start, names, texts, size = 0, [], [], 0
        end = np.array([end_id], "<u4").tobytes()

        def block():
            ids = [t + end for t in encoder.encode(texts)]
            lengths = [len(i) // 4 for i in ids]
            return sum(lengths), pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([names], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([b"".join(ids)], pa.binary())],
                ["part", "start", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                names.append(name)
                texts.append(text)
                size += len(text) + 1
                if size >= 2 * BLOCK_IDS:
                    n, made = block()
                    yield made
                    start, names, texts, size = start + n, [], [], 0
        if names:
            yield block()[1]
    return run


def _count(batches):
    total = np.zeros(1, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            if len(found) > len(total):
                found, total = total, found.astype(np.int64)
            total[:len(found)] += found
    symbols = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"symbol": pa.array(symbols, pa.int64()), "n": pa.array(total[symbols])})


def _compress(code: Code, offsets: dict[int, int]) -> Callable:
    def run(batches):
        for batch in batches:
            part, start, names, lengths, payload = batch.columns
            packed = []
            for ids in payload:
                checkpoints, words = code.encode(np.frombuffer(ids.as_buffer(), "<u4"))
                packed.append(np.array([len(checkpoints)], "<u8").tobytes() + checkpoints.astype("<u8").tobytes() + words)
            starts = [s + offsets[p] for p, s in zip(part.to_pylist(), start.to_pylist())]
            yield pa.RecordBatch.from_arrays([part, pa.array(starts, pa.int64()), names, lengths,
                                              pa.array(packed, pa.binary())], batch.schema.names)
    return run


def write_token_file(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     end_id: int = END_ID) -> None:
    """Encode every document, ``end_id`` after each, in ascending id order into a new token file at ``path``.

    Null texts count as empty; rows that share an id follow each other in no fixed order, rows without
    one come first.  ``path`` gets two tables: ``blocks`` and ``code`` (symbol, bits).
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id"))
    plain = stored(ordered.mapInArrow(_tokenize(tokenizer, end_id), BLOCK_SCHEMA), "token-ids")
    counts = (plain.select("payload").mapInArrow(_count, "symbol long, n long")
              .groupBy("symbol").agg(F.sum("n").alias("n")).orderBy("symbol").toPandas())
    symbols = counts["symbol"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), max(16, len(symbols).bit_length() + 2))
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "symbol long, bits int").coalesce(1) \
        .write.parquet(f"{path}/code")
    sizes = (plain.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    offsets, before = {}, 0
    for row in sizes:
        offsets[row.part], before = before, before + row.n
    plain.mapInArrow(_compress(Code(symbols, lengths), offsets), BLOCK_SCHEMA).write \
        .option("compression", "none").parquet(f"{path}/blocks")


def _decoded(code: Code) -> Callable:
    table = None

    def run(batches):
        nonlocal table
        table = code.table() if table is None else table
        for batch in batches:
            for start, names, lengths, payload in zip(*(c.to_pylist() for c in batch.columns[1:])):
                n = int(np.frombuffer(payload, "<u8", 1)[0])
                ids = decode(table, code.bits, np.frombuffer(payload, "<u8", n, 8), payload[8 + 8 * n:], sum(lengths))
                ends = np.cumsum(lengths)
                yield start, names, lengths, ends, ids.astype("<u4", copy=False)
    return run


def _code(spark: SparkSession, path: str) -> Code:
    table = spark.read.schema("symbol long, bits int").parquet(f"{path}/code").toPandas()
    return Code(table["symbol"].to_numpy(np.int64), table["bits"].to_numpy(np.uint8))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: (doc_id, start, ids), ``start`` being the number of ids before them."""
    decoded = _decoded(_code(spark, path))

    def run(batches):
        for start, names, lengths, ends, ids in decoded(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(names, pa.int64()), "start": pa.array(start + ends - lengths, pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype(np.int64)))})
    return (spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
            .mapInArrow(run, "doc_id long, start long, ids array<long>"))


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """What a token file holds per document: (doc_id, start, n_tokens, ids_crc32), decoded from its blocks."""
    decoded = _decoded(_code(spark, path))

    def run(batches):
        for start, names, lengths, ends, ids in decoded(batches):
            raw = memoryview(ids.tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(names, pa.int64()), "start": pa.array(start + ends - lengths, pa.int64()),
                "n_tokens": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths)],
                                      pa.int64())})
    return (spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
