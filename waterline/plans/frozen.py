"""Results of closed quarters, written once and never changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.plans.store import path_exists

CLOSED_QUARTERS = "year int, quarter int, folder string"


class FrozenQuarters:
    """Rows of closed quarters in ``root``.

    The rows of a run go to a folder of their own; only then are its quarters added to the list of
    closed ones.  A run that stops before leaves nothing that counts, and a listed quarter stays closed
    even if it has no rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def quarters(self) -> DataFrame:
        """The closed quarters and the folders that hold their rows."""
        path = f"{self.root}/quarters"
        if path_exists(self.spark, path):
            return self.spark.read.schema(CLOSED_QUARTERS).parquet(path)
        return self.spark.createDataFrame([], CLOSED_QUARTERS)

    def rows(self) -> DataFrame:
        """The rows of all closed quarters."""
        folders = [f"{self.root}/{r.folder}" for r in self.quarters().select("folder").distinct().collect()]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def still_open(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose year and quarter are not closed."""
        return df.join(self.quarters(), ["year", "quarter"], "left_anti")

    def freeze(self, rows: DataFrame, quarters: DataFrame) -> None:
        """Close these quarters (year, quarter) with ``rows``."""
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}")
        quarters.select("year", "quarter", F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{self.root}/quarters")
