"""CSV, JSON and Parquet sinks and readers for the star schema, reports and feed.

CSV uses RFC 4180 quoting (a quote inside a field is doubled), a header row,
ISO dates, plain decimals and an empty unquoted field for NULL; every read
declares its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from waterline.schemas import FACT, FACT_COLUMNS, MASTER_SCHEMAS, REBATE_PROGRAMS, REBATE_PROGRAMS_TYPED
from waterline.functions.text import parse_list_text

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write headered CSV, replacing earlier output at ``path``.

    ``single_file`` coalesces to one part file, which keeps the row order of a
    sorted report; use it only for small, aggregated tables.  Large exports take
    about a tenth of the space with ``compression="gzip"``; ``read_csv`` reads both.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(emptyValue='""', compression=compression, **CSV_OPTIONS).csv(path)


# Placeholder the reader gives a quoted empty field, so that it can be told apart from NULL.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with ``schema``: an empty field is NULL, a quoted empty field ``""`` is ''."""
    raw = spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", emptyValue=_EMPTY_MARK,
                                            **CSV_OPTIONS).csv(path)
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """The fact from its CSV export, with the declared fact schema."""
    return read_csv(spark, path, FACT).select(*FACT_COLUMNS)


def read_programs_csv(spark: SparkSession, path: str) -> DataFrame:
    """The campaign master from its CSV export, with the family list parsed."""
    raw = read_csv(spark, path, REBATE_PROGRAMS)
    return raw.withColumn("eligible_families", parse_list_text(F.col("eligible_families"))).select(
        *REBATE_PROGRAMS_TYPED.fieldNames())


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_fact(fact: DataFrame, path: str, gathered: bool = False) -> None:
    """Write the fact as Parquet partitioned by year and quarter, replacing earlier output.

    Rows are clustered by their partition first so each task writes few files;
    a large quarter is split over several tasks by size.  ``gathered`` says that
    they already are (see ``operators.lines.by_quarter``).
    """
    write_parquet(fact if gathered else fact.hint("rebalance", "year", "quarter"), path, ["year", "quarter"])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT).parquet(path).select(*FACT_COLUMNS)


def read_master_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(MASTER_SCHEMAS[name]).parquet(path)


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON document, keeping NULL fields."""
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
