"""Intermediate tables in the shared work folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from waterline.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared work folder and read it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as tell it from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Places of a filter of wanted values.  64 share a row, so 2**18 rows are broadcast at most.
PLACES = 2**24


def possibly_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be among the values of the first column of ``wanted``, and few others.

    Only the hash places that wanted values occupy are broadcast, as bits.  Use it before an exact join,
    to shuffle fewer rows; nulls go.
    """
    def place(name: str):
        return F.pmod(F.xxhash64(name), F.lit(PLACES))

    def word(at):
        return F.shiftright(at, 6).alias("_word")

    def bit(at):
        return F.pmod(at, F.lit(64)).cast("int")

    at = place(wanted.columns[0])
    taken = (wanted.select(word(at), bit(at).alias("_bit"))
             .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    return (rows.where(F.col(column).isNotNull()).withColumn("_word", word(place(column)))
            .join(F.broadcast(taken), "_word").where(F.getbit("_bits", bit(place(column))) == 1).select(rows.columns))
