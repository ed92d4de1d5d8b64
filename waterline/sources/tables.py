"""Readers for the raw order-line feed and the master tables (Parquet)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waterline.schemas import MASTER_SCHEMAS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_lines")


@dataclass(frozen=True)
class Masters:
    """The six master tables.  They are small and do not grow with the feed."""

    sku_master: DataFrame
    channel_partners: DataFrame
    rebate_programs: DataFrame
    partner_contracts: DataFrame
    rival_prices: DataFrame
    price_factors: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MASTER_SCHEMAS}


def read_masters(spark: SparkSession, data_dir: str) -> Masters:
    return Masters(**{name: read_table(spark, data_dir, name) for name in MASTER_SCHEMAS})
