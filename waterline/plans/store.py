"""An upsertable fact store on plain Parquet.

Layout under one root folder:

* ``state/``      versions seen per id (top/bottom structs, see ``operators.lines``), partitioned by ``bucket``
                  (a hash of the id).  A merge only adds files with what its batch showed; readers combine an id's rows.
* ``fact/``       the fact, partitioned by ``year`` and ``quarter``
* ``quarantine/`` rejected current lines, partitioned by ``load_month``

The cost of a merge follows its batch: it replaces the fact quarters that its ids
were or now are in, and the quarantine's months likewise, and leaves all other files
alone.  Only a bucket of the state that has gathered many small files is written anew.

New contents are first written to a folder under ``changes/``, whose list of touched
partitions is written last.  Only a change with that list is applied; a merge that
was stopped while applying is applied again before the next one starts, so no
stop loses rows.  What the batch showed is written once: its files are moved into the state, and so are those of
fact quarters that the store does not have yet.  A partition left without rows is overwritten with an empty table.
An applied change is deleted by the merge that made it; those of stopped merges stay, marked as applied.

A merge is idempotent: versions combine with max/min, so replaying
a batch (after a failure, or a repeated batch) gives the same store.  That is
what makes the streaming ingest exactly-once on top of ``foreachBatch``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waterline.functions.lookup import drop_keys, keep_keys, likely_shared, mark_keys
from waterline.operators.fact import fact_from_priced, prepare_masters, price_lines
from waterline.operators.lines import by_quarter, compact_line_state, line_validation_quarantine, merge_line_state, \
    resolve_state, utc_date, with_rejection_reason
from waterline.schemas import FACT, FACT_COLUMNS
from waterline.session import reliable_checkpoint
from waterline.sources.files import read_fact
from waterline.sources.tables import Masters

DEFAULT_BUCKETS = 16
FACT_PARTS = ["year", "quarter"]
#: Fact quarters that a change brings and the store did not have before.
NEW_QUARTERS = "new_fact"
PARTITION_KEYS = {"fact": FACT_PARTS, "quarantine": ["load_month"], "state": ["bucket"]}
#: A bucket of the state is written anew once it holds more than MAX_SMALL_FILES files below SMALL_FILE bytes.
SMALL_FILE = 2 * 2**20
MAX_SMALL_FILES = 32

# Brings tables derived from the fact up to date: called with the store and the changed (year, quarter) pairs.
Refresh = Callable[["FactStore", list[tuple]], None]


def bucket_of(id_col: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def load_month_of(loaded_at: Column) -> Column:
    """UTC month of loading as a number such as 202607; 0 if unknown."""
    return F.coalesce(F.date_format(utc_date(loaded_at), "yyyyMM").cast("int"), F.lit(0))


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _parts_filter(parts: list[tuple], names: list[str]) -> Column:
    cond = F.lit(False)
    for values in parts:
        term = F.lit(True)
        for n, v in zip(names, values):
            term = term & (F.col(n) == F.lit(v))
        cond = cond | term
    return cond


def part_folder(names: list[str], values: Iterable) -> str:
    return "/".join(f"{n}={v}" for n, v in zip(names, values))


def replace_parts(spark: SparkSession, df: DataFrame, path: str, names: list[str], touched: Iterable[tuple],
                  gathered: bool = False) -> None:
    """Replace the ``touched`` partitions of the table at ``path`` by ``df``'s rows.

    ``df`` must not read ``path``.  Rows are gathered by partition, unless they already are; large partitions are
    split by size.
    """
    present = {tuple(r) for r in df.select(*names).distinct().collect()}
    rows = df if gathered else df.hint("rebalance", *names)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path)
    data_schema = StructType([f for f in df.schema.fields if f.name not in names])
    for part in set(touched) - present:
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{part_folder(names, part)}")


class FactStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    # Paths and reads ----------------------------------------------------------
    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def exists(self) -> bool:
        return path_exists(self.spark, self.state_path)

    def fact(self) -> DataFrame:
        if not path_exists(self.spark, self.fact_path):
            return self.spark.createDataFrame([], FACT)
        return read_fact(self.spark, self.fact_path)

    def quarantine(self) -> DataFrame:
        if not path_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], "transaction_id string, reason string, loaded_at timestamp")
        return self.spark.read.parquet(self.quarantine_path).select("transaction_id", "reason", "loaded_at")

    def _state(self, buckets: list[int]) -> DataFrame:
        """What was seen of the ids in ``buckets``; an id has a row for each merge that brought it."""
        return self.spark.read.parquet(self.state_path).where(F.col("bucket").isin(buckets))

    def _crowded(self, buckets: list[int]) -> list[int]:
        """Those of ``buckets`` in which merges have left many small files."""
        crowded = []
        for bucket in buckets:
            path, fs = _hadoop_path(self.spark, f"{self.state_path}/bucket={bucket}")
            if fs.exists(path) and sum(f.getLen() < SMALL_FILE for f in fs.listStatus(path)) > MAX_SMALL_FILES:
                crowded.append(bucket)
        return crowded

    def _parts_with(self, name: str, ids: DataFrame, candidates: list[tuple]) -> set[tuple]:
        """Those of the ``candidates`` among a table's partitions that hold any of ``ids``; reads only the ids."""
        path, keys = f"{self.root}/{name}", PARTITION_KEYS[name]
        if not candidates or not path_exists(self.spark, path):
            return set()
        rows = self.spark.read.parquet(path).where(_parts_filter(candidates, keys))
        return {tuple(r) for r in keep_keys(rows.select("transaction_id", *keys), ids).select(*keys).distinct().collect()}

    # Writes -------------------------------------------------------------------------
    def _write_seen(self, batch: DataFrame, change: str) -> DataFrame:
        """Write what a batch shows of each id, by bucket, and read it back."""
        seen = compact_line_state(batch).withColumn("bucket", bucket_of(F.col("transaction_id"), self.buckets))
        seen.write.partitionBy("bucket").parquet(f"{change}/seen")
        return self.spark.read.schema(seen.schema).parquet(f"{change}/seen")

    def _move_files(self, source: str, target: str) -> None:
        """Move the files of one folder into another; those moved before a stop are there already."""
        path, fs = _hadoop_path(self.spark, source)
        fs.mkdirs(_hadoop_path(self.spark, target)[0])
        for file in (s.getPath() for s in fs.listStatus(path)):
            if not fs.rename(file, _hadoop_path(self.spark, f"{target}/{file.getName()}")[0]):
                raise OSError(f"could not move {file} to {target}")

    def _move_seen(self, change: str) -> None:
        """Add the files with what a batch showed to the state."""
        path, fs = _hadoop_path(self.spark, f"{change}/seen")
        for bucket in (s.getPath() for s in fs.listStatus(path) if s.isDirectory()):
            self._move_files(str(bucket), f"{self.state_path}/{bucket.getName()}")

    def _write_change(self, change: str, tables: dict[str, DataFrame], touched: dict[str, list[tuple]]) -> None:
        """Write the new contents of ``touched`` partitions beside the store, and their list last."""
        for name, df in tables.items():
            df.write.partitionBy(*PARTITION_KEYS[name] if name == "fact" else []).parquet(f"{change}/{name}")
        parts = [(name, [int(v) for v in part]) for name, parts in touched.items() for part in parts]
        self.spark.createDataFrame(parts, "name string, part array<int>").coalesce(1).write.parquet(f"{change}/touched")

    def _apply(self, change: str, refresh: Refresh | None) -> list[tuple]:
        """Overwrite the partitions a change lists, add what it saw, run ``refresh``, and mark it as applied."""
        spark = self.spark
        listed = spark.read.parquet(f"{change}/touched").collect()
        for name, keys in PARTITION_KEYS.items():
            touched = {tuple(r["part"]) for r in listed if r["name"] == name}
            if touched and name == "fact":
                # New lines of the fact were gathered before they were priced, and stored ones lie by quarter.
                rows = read_fact(spark, f"{change}/fact").where(_parts_filter(sorted(touched), keys))
                replace_parts(spark, rows, self.fact_path, keys, touched, True)
            elif touched:
                replace_parts(spark, spark.read.parquet(f"{change}/{name}"), f"{self.root}/{name}", keys, touched)
        new = [tuple(r["part"]) for r in listed if r["name"] == NEW_QUARTERS]
        for folder in (part_folder(FACT_PARTS, part) for part in new):
            self._move_files(f"{change}/fact/{folder}", f"{self.fact_path}/{folder}")
        self._move_seen(change)
        quarters = sorted([*new, *(tuple(r["part"]) for r in listed if r["name"] == "fact")])
        if refresh is not None:
            refresh(self, quarters)
        path, fs = _hadoop_path(spark, f"{change}/touched")
        fs.rename(path, _hadoop_path(spark, f"{change}/applied")[0])
        return quarters

    def recover(self, refresh: Refresh | None = None) -> None:
        """Apply what a stopped merge had written completely but not yet applied."""
        path, fs = _hadoop_path(self.spark, f"{self.root}/changes")
        if fs.exists(path):
            for change in sorted(str(s.getPath()) for s in fs.listStatus(path)):
                if path_exists(self.spark, f"{change}/touched/_SUCCESS"):
                    self._apply(change, refresh)

    # Merge ------------------------------------------------------------------------------
    def merge(self, batch: DataFrame, masters: Masters, refresh: Refresh | None = None) -> list[tuple]:
        """Upsert raw order lines; the fact then equals a full rebuild over all lines seen.

        Returns the (year, quarter) pairs that changed.  ``refresh`` is called with the
        store and those pairs; if it is stopped, the next merge calls it again.
        """
        self.recover(refresh)
        change = f"{self.root}/changes/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path, fs = _hadoop_path(self.spark, change)
        seen = self._write_seen(batch, change)
        buckets = sorted(r[0] for r in seen.select("bucket").distinct().collect())
        if not buckets:
            fs.delete(path, True)
            return []
        merged, again = seen.drop("bucket"), None
        old_quarters, old_months = set(), set()
        if self.exists():
            state = self._state(buckets).drop("bucket")
            # Few ids were seen before; only these are looked up and combined.
            again = reliable_checkpoint(likely_shared(merged, state, "transaction_id"))
            known = reliable_checkpoint(merge_line_state(keep_keys(state, again)))
            marked = mark_keys(merged, F.col("transaction_id"), again, "_again")
            merged = marked.where(~F.col("_again")).drop("_again").unionByName(
                merge_line_state(marked.where("_again").drop("_again"), known))
            before = resolve_state(known).select(
                F.year("transaction_date").alias("year"), F.quarter("transaction_date").alias("quarter"),
                load_month_of(F.col("loaded_at")).alias("load_month"))
            quarters = [tuple(r) for r in before.select(*FACT_PARTS).where("year is not null").distinct().collect()]
            months = [tuple(r) for r in before.select("load_month").distinct().collect()]
            old_quarters = self._parts_with("fact", again, quarters)
            old_months = self._parts_with("quarantine", again, months)

        pm = prepare_masters(masters)
        checked = reliable_checkpoint(with_rejection_reason(by_quarter(resolve_state(merged)), pm.skus, pm.partners))
        # Pricing is map-side work over the checkpointed lines, so it is recomputed rather than stored again.
        valid = fact_from_priced(price_lines(checked.where(F.col("reason").isNull()), pm))
        rejected = line_validation_quarantine(checked).withColumn("load_month", load_month_of(F.col("loaded_at")))

        tables, touched = {}, {}
        for name, new, old_parts in (("fact", valid, old_quarters), ("quarantine", rejected, old_months)):
            keys = PARTITION_KEYS[name]
            touched[name] = sorted(old_parts | {tuple(r) for r in new.select(*keys).distinct().collect()})
            # A touched partition keeps its other ids' rows.
            if again is not None and path_exists(self.spark, f"{self.root}/{name}"):
                stored = read_fact(self.spark, self.fact_path) if name == "fact" else self.spark.read.parquet(
                    self.quarantine_path)
                new = drop_keys(stored.where(_parts_filter(touched[name], keys)), again).unionByName(new)
            tables[name] = new.select(*FACT_COLUMNS) if name == "fact" else new
        crowded = self._crowded(buckets)
        if crowded:
            touched["state"] = [(b,) for b in crowded]
            # With this batch, whose files may have been moved already when the bucket is replaced after a stop.
            tables["state"] = merge_line_state(self._state(crowded), seen.where(F.col("bucket").isin(crowded))).withColumn(
                "bucket", bucket_of(F.col("transaction_id"), self.buckets))

        touched[NEW_QUARTERS] = [p for p in touched["fact"]
                                 if not path_exists(self.spark, f"{self.fact_path}/{part_folder(FACT_PARTS, p)}")]
        touched["fact"] = [p for p in touched["fact"] if p not in touched[NEW_QUARTERS]]
        self._write_change(change, tables, touched)
        quarters = self._apply(change, refresh)
        fs.delete(path, True)
        return quarters


def merge_batch_into_store(spark: SparkSession, root: str, existing_lines: DataFrame | None, batch: DataFrame,
                           masters: Masters) -> FactStore:
    """Create a store from ``existing_lines`` (if given) and upsert ``batch`` into it."""
    store = FactStore(spark, root)
    if existing_lines is not None:
        store.merge(existing_lines, masters)
    store.merge(batch, masters)
    return store
