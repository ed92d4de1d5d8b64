"""Packing of documents into fixed-length token sequences by a grouping genetic algorithm.

Pieces are dealt into fields of a few thousand.  Every field lives on several
islands, each with its own population of packings.  Crossover injects whole
well-filled sequences of one packing into another, drops the sequences they
overlap, and places what was displaced by best fit.  Between epochs each
island's best packing migrates to the next island.  Well-filled sequences are
then final; the pieces of the others meet again in fewer fields.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from waterline.llm.stored import stored
from waterline.llm.token_ids import token_ids

FIELD_PIECES = 3000
ISLANDS = 2
EPOCHS = 2
POPULATION = 8
#: Crossovers in a row without a better packing after which an island rests until the next epoch.
PATIENCE = 20
WELL_FILLED = 0.98
TOGETHER = 500

#: Bins, each with the tokens in it and the numbers of its pieces.
Packing = list[tuple[int, list[int]]]


def best_fit(bins: Packing, loose: Iterable[int], lengths: list[int], capacity: int) -> Packing:
    """Put the loose pieces, in the given order, each into the fullest bin that has room, else into a new one."""
    bins = list(bins)
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for i, (fill, _) in enumerate(bins):
        if room := capacity - fill:
            by_room.setdefault(room, []).append(i)
            rooms |= 1 << room
    for piece in loose:
        need = lengths[piece]
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i] = bins[i][0] + need, [*bins[i][1], piece]
        else:
            room, i = capacity, len(bins)
            bins.append((need, [piece]))
        if left := room - need:
            by_room.setdefault(left, []).append(i)
            rooms |= 1 << left
    return bins


def _fitness(bins: Packing) -> tuple[int, int]:
    """Fewer bins first, then more uneven fill, which leaves more room in one place."""
    return -len(bins), sum(fill * fill for fill, _ in bins)


def crossed(giver: Packing, taker: Packing, lengths: list[int], capacity: int, luck: random.Random) -> Packing:
    """``taker`` with about a third of the giver's well-filled bins injected whole."""
    full = sorted(giver, key=lambda b: -b[0])[:max(1, len(giver) * 2 // 3)]
    injected = [b for b in full if luck.random() < 0.5]
    taken = {p for _, members in injected for p in members}
    kept, displaced = [], []
    for b in taker:
        if taken.isdisjoint(b[1]):
            kept.append(b)
        else:
            displaced.extend(p for p in b[1] if p not in taken)
    kept.sort(key=lambda b: b[0])
    emptiest = luck.randrange(1, 4)
    displaced += [p for _, members in kept[:emptiest] for p in members]
    kept = kept[emptiest:]
    return best_fit(injected + kept, sorted(displaced, key=lambda p: -lengths[p]), lengths, capacity)


def evolve(population: list[Packing], lengths: list[int], capacity: int, luck: random.Random) -> list[Packing]:
    """A population crossed for as long as that brings better packings, the best packing first."""
    population = list(population)
    while len(population) < POPULATION:
        noise = 0.2 * len(population) / POPULATION
        order = sorted(range(len(lengths)), key=lambda p: -lengths[p] * (1 - noise * luck.random()))
        population.append(best_fit([], order, lengths, capacity))

    def fittest(scored: list[tuple]) -> list[tuple]:
        return sorted(scored, key=lambda s: s[0], reverse=True)[:POPULATION]

    scored, idle = fittest([(_fitness(b), b) for b in population]), 0
    while idle < PATIENCE:
        (_, giver), (_, taker) = luck.sample(scored, 2)
        child = crossed(giver, taker, lengths, capacity, luck)
        fitness = _fitness(child)
        idle = 0 if fitness > scored[0][0] else idle + 1
        scored = fittest([*scored, (fitness, child)])
    return [bins for _, bins in scored]


def _pieces(path: str, capacity: int, end_id: int, keep_ids: bool) -> Callable:
    def run(batches):
        encoder, item = token_ids(path), TaskContext.get().partitionId() << 33
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                part = batch.slice(first, TOGETHER)
                rows = []
                for name, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = memoryview(encoder.encode([text.as_py() or ""])[0] + end)
                    for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        rows.append((item, name, n, at // 4, len(cut) // 4, zlib.crc32(cut),
                                     bytes(cut) if keep_ids else None))
                        item += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                                                                pa.int64(), pa.int64(), pa.binary()))],
                    ["item", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def _epoch(capacity: int, epoch: int) -> Callable:
    """One row per field and island in and out; a packing is each piece's bin number."""
    def run(batches):
        for batch in batches:
            out = []
            for field, island, items, lengths, own, guest in zip(*(c.to_pylist() for c in batch.columns)):
                population = []
                for numbers in [*(own or []), *(guest or [])]:
                    bins: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
                    for piece, b in enumerate(numbers):
                        bins[b].append(piece)
                    population.append([(sum(lengths[p] for p in members), members) for members in bins])
                best = evolve(population, lengths, capacity, random.Random(f"{field} {island} {epoch}"))
                packings = []
                for bins in best:
                    numbers = [0] * len(lengths)
                    for b, (_, members) in enumerate(bins):
                        for piece in members:
                            numbers[piece] = b
                    packings.append(numbers)
                bins, uneven = _fitness(best[0])
                out.append((field, island, items, lengths, packings, -bins, -uneven))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                    pa.list_(pa.list_(pa.int32())), pa.int64(), pa.int64()))] if out else [],
                ["field", "island", "items", "lengths", "packings", "n_bins", "evenness"]) if out else batch.slice(0, 0)
    return run


_STATE = ("field long, island int, items array<long>, lengths array<int>, packings array<array<int>>, "
          "n_bins long, evenness long")


def _solve(items: DataFrame, fields: int, capacity: int) -> DataFrame:
    """(item, length, field, bin) of the best packing of each field."""
    dealt = (items.withColumn("field", F.pmod(F.xxhash64("item"), F.lit(fields)))
             .groupBy("field").agg(F.sort_array(F.collect_list(F.struct("item", F.col("length").cast("int")
                                                                        .alias("length")))).alias("pieces")))
    state = dealt.select("field", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
                         F.col("pieces.item").alias("items"), F.col("pieces.length").alias("lengths"),
                         F.lit(None).cast("array<array<int>>").alias("packings"),
                         F.lit(None).cast("array<array<int>>").alias("guest"))
    for epoch in range(EPOCHS):
        if epoch:
            elite = state.select("field", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                 F.slice("packings", 1, 1).alias("guest"))
            state = state.select("field", "island", "items", "lengths", "packings").join(elite, ["field", "island"])
        state = stored(state.repartition("field", "island").mapInArrow(_epoch(capacity, epoch), _STATE), "islands")
    best = state.groupBy("field").agg(F.min(F.struct("n_bins", "evenness", "island")).alias("best"))
    chosen = state.join(best.select("field", F.col("best.island").alias("island")), ["field", "island"])
    return chosen.select("field", F.explode(F.arrays_zip(
        "items", "lengths", F.element_at("packings", 1).alias("bins"))).alias("p")).select(
        F.col("p.items").alias("item"), F.col("p.lengths").alias("length"), "field", F.col("p.bins").alias("bin"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Place every document's tokens, ``end_id`` after them, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset), with
    ``ids`` (little-endian unsigned 32-bit) if ``keep_ids``.  Only documents longer than a sequence
    are cut.  Null and empty texts are one piece of one token; each input row is packed, rows that
    share an id too; no rows give no rows.
    """
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_pieces(tokenizer, capacity, end_id, keep_ids),
                                "item long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"),
                    "pieces")
    whole = pieces.where(F.col("length") == capacity).select("item", F.col("item").alias("sequence_id"),
                                                            F.lit(0).cast("long").alias("offset"))
    left, placed = pieces.where(F.col("length") < capacity).select("item", "length"), [whole]
    while n := left.count():
        fields = max(1, round(n / FIELD_PIECES))
        solved = stored(_solve(left, fields, capacity), "packed")
        inside = solved.groupBy("field", "bin").agg(
            F.sum("length").alias("fill"), F.min("item").alias("sequence_id"),
            F.sort_array(F.collect_list(F.struct("item", "length"))).alias("members"))
        final = inside if fields == 1 else inside.where(F.col("fill") >= WELL_FILLED * capacity)
        rest = inside.where(F.col("fill") < WELL_FILLED * capacity).select(F.explode("members").alias("m")).select("m.*")
        if fields > 1 and 2 * rest.count() > n:
            final, fields = inside, 1
        lengths = F.col("members.length")
        placed.append(final.select("sequence_id", F.posexplode("members").alias("i", "m"), lengths.alias("lengths"))
                      .select("m.item", "sequence_id", F.aggregate(
                          F.slice("lengths", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda a, x: a + x)
                          .alias("offset")))
        if fields == 1:
            break
        left = stored(rest, "unpacked")
    places = placed[0]
    for more in placed[1:]:
        places = places.union(more)
    return pieces.join(places, "item").select(
        F.col("doc_id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
        *(["ids"] if keep_ids else []))
