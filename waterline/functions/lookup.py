"""Joins to small master data that never shuffle the large side.

Spark itself chooses how to join them, from their sizes in bytes: small ones are
broadcast, others shuffled.

``effective_dated`` turns a table of date intervals into per-month candidate
lists, so matching a line to the intervals that hold its date is an
equi-join on (key..., month) followed by an array filter on the line: no
cross join, no range join and no shuffle of the lines.

``keep_keys`` and ``drop_keys`` are for keys that grow with the data: most other
rows are told apart before the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash places of a filter of keys.  64 share a row, so at most 2**20 small rows are broadcast, whatever the input.
FILTER_PLACES = 2**26


def month_key(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def effective_dated(intervals: DataFrame, keys: list[str], start: str, end: str,
                    payload: list[str], ascending: bool = True,
                    candidates: str = "candidates") -> DataFrame:
    """Group intervals by (keys, month) into sorted candidate arrays.

    Each interval [start, end] (both inclusive) is listed under every calendar
    month it overlaps.  ``payload`` columns form a struct; the array is sorted
    by that struct (ascending or descending), so its field order is the
    preference order.  Intervals with end < start or a null bound are dropped.
    """
    item = F.struct(*[F.col(c) for c in payload], F.col(start).alias("_from"), F.col(end).alias("_to"))
    months = F.sequence(month_key(F.col(start)), month_key(F.col(end)), F.expr("interval 1 month"))
    exploded = (intervals
                .where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
                .select(*keys, item.alias("_item"), F.explode(months).alias("_month")))
    return (exploded.groupBy(*keys, "_month")
            .agg(F.sort_array(F.collect_list("_item"), asc=ascending).alias(candidates)))


def first_covering(candidates: Column, date_col: Column) -> Column:
    """The first candidate whose [_from, _to] holds ``date_col``, or NULL."""
    return F.get(F.filter(candidates, lambda x: (x["_from"] <= date_col) & (date_col <= x["_to"])), 0)


def mark_keys(rows: DataFrame, key: Column, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a column ``mark`` that is true wherever ``key`` is in ``keys``, a table of one column, and for few others.

    Only the hash places taken by keys are broadcast, as bits.  With very many keys the places fill up.
    """
    def word(value: Column) -> Column:
        return F.shiftright(F.pmod(F.xxhash64(value), F.lit(FILTER_PLACES)), 6).alias("_word")

    def bit(value: Column) -> Column:
        return F.pmod(F.pmod(F.xxhash64(value), F.lit(FILTER_PLACES)), F.lit(64)).cast("int")

    known = F.col(keys.columns[0])
    taken = (keys.select(word(known), bit(known).alias("_bit")).groupBy("_word")
             .agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    return rows.withColumn("_word", word(key)).join(F.broadcast(taken), "_word", "left").select(
        *rows.columns, F.coalesce(F.getbit("_bits", bit(key)) == 1, F.lit(False)).alias(mark))


def keep_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose key is in ``keys``, a table of one column that ``rows`` has too.

    Most rows without a key are dropped before the exact join shuffles the rest.
    """
    key = keys.columns[0]
    return mark_keys(rows, F.col(key), keys, "_likely").where("_likely").select(*rows.columns).join(keys, key, "left_semi")


def drop_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose key is not in ``keys``, a table of one column that ``rows`` has too.

    Most rows are kept without a shuffle; only those that likely have a key are compared exactly.
    """
    key = keys.columns[0]
    marked = mark_keys(rows, F.col(key), keys, "_likely")
    likely = marked.where("_likely").select(*rows.columns).join(keys, key, "left_anti").select(*rows.columns)
    return marked.where(~F.col("_likely")).select(*rows.columns).unionByName(likely)


def likely_shared(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The keys of ``rows`` that ``others`` has too, and few others; only hashes of the keys are shuffled."""
    hashes = rows.select(F.xxhash64(key).alias("_id"), F.lit(1).alias("_side")).union(
        others.select(F.xxhash64(key), F.lit(2)))
    both = hashes.groupBy("_id").agg(F.expr("bit_or(_side)").alias("_sides")).where("_sides = 3").select("_id")
    return mark_keys(rows.select(key), F.xxhash64(key), both, "_likely").where("_likely").select(key)
