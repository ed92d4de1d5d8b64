"""Structured Streaming jobs over the raw order-line feed.

The feed folder is read as a file stream with the declared schema, in file
(load) order, ``max_files_per_trigger`` files per micro-batch.  Every job
writes through ``foreachBatch`` into tables whose updates are idempotent
(replaying a micro-batch rewrites the same partitions with the same rows),
so together with the stream's checkpointed progress each line counts exactly
once across stops and restarts.

* fact ingest: each micro-batch is upserted into a ``FactStore``;
* monthly KPIs and campaign accrual: after the upsert, the touched fact
  quarters are re-aggregated and their rows replaced;
* late-line alerts: each micro-batch adds what it saw of every id, and only the
  alerts that it raises, corrects or withdraws;
* arrival monitor: each micro-batch adds its counts per hour and id, and the
  hourly windows that it opens, closes or corrects.

The last two write every micro-batch to a folder of its own, which a replay
replaces, so a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.operators.analysis import monthly_trend
from waterline.operators.findings import growth_rebate
from waterline.operators.lines import late_line_audit, utc_date
from waterline.operators.reports import count_if
from waterline.operators.star_sql import with_star
from waterline.plans.store import FACT_PARTS, FactStore, Refresh, is_directory, path_exists, replace_parts
from waterline.schemas import TXN_LINES
from waterline.session import reliable_checkpoint
from waterline.sources.tables import read_masters, table_path

BatchFn = Callable[[DataFrame, int], None]


def _stream_source_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts for ``source``.

    A folder is used as it is.  A single file becomes a glob matching only
    that file (its last character in brackets), since the file source lists a
    folder or a glob, not a bare file.
    """
    source = source.rstrip("/")
    if is_directory(spark, source) or any(ch in source for ch in "*?[{"):
        return source
    return f"{source[:-1]}[{source[-1]}]"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream: a Parquet file or folder of files, oldest first."""
    reader = spark.readStream.schema(TXN_LINES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_source_path(spark, source))


def run_stream(stream: DataFrame, on_batch: BatchFn, progress_dir: str, available_now: bool = True) -> None:
    """Run ``on_batch`` for every micro-batch; progress is saved in ``progress_dir``."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", progress_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# Fact ingest --------------------------------------------------------------------------

def ingest_feed(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                max_files_per_trigger: int | None = None,
                refresh: Refresh | None = None) -> FactStore:
    """Stream the feed into a fact store under ``root`` (progress in ``root/_progress``).

    ``source`` defaults to the feed file in ``data_dir``; masters come from ``data_dir``.
    Calling this again with the same ``root`` resumes from the saved progress.
    """
    masters = read_masters(spark, data_dir)
    store = FactStore(spark, f"{root}/store")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, masters, refresh)

    run_stream(feed_stream(spark, source or table_path(data_dir, "txn_lines"), max_files_per_trigger), on_batch,
               f"{root}/_progress")
    return store


def _quarter_filter(parts: list[tuple]) -> F.Column:
    cond = F.lit(False)
    for y, q in parts:
        cond = cond | ((F.col("year") == y) & (F.col("quarter") == q))
    return cond


def _refresh_by_quarter(spark: SparkSession, path: str, summarize: Callable[[DataFrame], DataFrame]) -> Refresh:
    """Re-aggregate the fact quarters that a merge changed into ``path``."""

    def refresh(store: FactStore, quarters: list[tuple]) -> None:
        if quarters:
            rows = summarize(store.fact().where(_quarter_filter(quarters)))
            replace_parts(spark, reliable_checkpoint(rows), path, FACT_PARTS, quarters)
    return refresh


def _monthly_rows(fact: DataFrame) -> DataFrame:
    return monthly_trend(fact).withColumn("quarter", ((F.col("month") - 1) / 3 + 1).cast("int"))


def _accrual_rows(fact: DataFrame) -> DataFrame:
    g = fact.where(F.col("rebate_promo_id").isNotNull()).groupBy("rebate_promo_id", "year", "quarter", "month").agg(
        count_if(F.col("rebate_amount") > 0).alias("redeemed_lines"), F.sum("rebate_amount").alias("accrued"))
    return g.select("rebate_promo_id", "year", "quarter", "month", "redeemed_lines",
                    F.col("accrued").cast("double").alias("accrued_rebate"))


def monthly_kpis_from_stream(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly trend kept current as lines stream in (late lines and corrections included)."""
    path = f"{root}/monthly"
    ingest_feed(spark, data_dir, root, source, max_files_per_trigger, _refresh_by_quarter(spark, path, _monthly_rows))
    if not path_exists(spark, path):
        return monthly_trend(FactStore(spark, f"{root}/store").fact())
    return spark.read.parquet(path).select("year", "month", "net_revenue", "volume", "avg_discount", "avg_margin",
                                           "rebate_spend", "asp")


def campaign_accrual_from_stream(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rebate accrued per campaign and business month, kept current as lines stream in."""
    path = f"{root}/accrual"
    ingest_feed(spark, data_dir, root, source, max_files_per_trigger, _refresh_by_quarter(spark, path, _accrual_rows))
    if not path_exists(spark, path):
        return _accrual_rows(FactStore(spark, f"{root}/store").fact()).drop("quarter")
    return spark.read.parquet(path).select("rebate_promo_id", "year", "month", "redeemed_lines", "accrued_rebate")


def growth_rebate_from_stream(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarterly growth rebate per distributor, kept current as lines stream in.

    Revenue per distributor is kept per quarter; from it the rebates of the changed
    quarters and of the quarters after them are computed again.
    """
    revenue_path, path = f"{root}/revenue", f"{root}/growth_rebate"

    def revenue(fact: DataFrame) -> DataFrame:
        return fact.groupBy("distributor_id", "year", "quarter").agg(F.sum("net_revenue").alias("net_revenue"))

    keep_revenue = _refresh_by_quarter(spark, revenue_path, revenue)

    def refresh(store: FactStore, quarters: list[tuple]) -> None:
        if quarters:
            keep_revenue(store, quarters)
            affected = sorted({*quarters, *((y + q // 4, q % 4 + 1) for y, q in quarters)})
            rows = growth_rebate(spark.read.parquet(revenue_path)).where(_quarter_filter(affected))
            replace_parts(spark, reliable_checkpoint(rows), path, FACT_PARTS, affected)

    ingest_feed(spark, data_dir, root, source, max_files_per_trigger, refresh)
    if not path_exists(spark, path):
        return growth_rebate(FactStore(spark, f"{root}/store").fact())
    return spark.read.parquet(path).select("distributor_id", "year", "quarter", "revenue", "prev_revenue",
                                           "growth_rebate")


# Tables that grow by micro-batch -----------------------------------------------------------

def _add_batch(rows: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows to its own folder; writing it again replaces them."""
    if by:
        rows = rows.hint("rebalance", *by)
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/batch={batch_id}")


def _batches(spark: SparkSession, path: str, before: int, schema: str) -> DataFrame:
    """The rows of all micro-batches before the given one, with the number of each as ``batch``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < before)


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """Of each key the row of the last micro-batch that has one."""
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "batch").alias("row"))
    return newest.select("row.*")


ALL_BATCHES = 2**62

# Late-line alerts -----------------------------------------------------------------------

SEEN = "transaction_id string, transaction_date date, loaded_at timestamp, batch long"
ALERTS = ("transaction_id string, transaction_date date, first_loaded_at timestamp, lag_days int, year int, month int, "
          "raised boolean, batch long")

def late_line_alerts_from_stream(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                                 max_files_per_trigger: int | None = None, max_lag_days: int = 14) -> DataFrame:
    """One alert per id whose first version arrived more than ``max_lag_days`` after its business date.

    ``root/alerts`` has each alert once, in the micro-batch that raised it.  If an earlier version of the line turns up
    later, a further row corrects the alert or withdraws it (``raised`` is false).
    """
    seen_path, alert_path = f"{root}/seen", f"{root}/alerts"
    values = ["transaction_date", "first_loaded_at", "lag_days", "year", "month"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("transaction_id").agg(F.min("transaction_date").alias("transaction_date"),
                                                   F.min("loaded_at").alias("loaded_at"))
        _add_batch(first, seen_path, batch_id)
        seen = _batches(spark, seen_path, batch_id + 1, SEEN)
        own = seen.where(F.col("batch") == batch_id)
        old = _latest(_batches(spark, alert_path, batch_id, ALERTS), "transaction_id").where("raised")
        # Only ids that look late here, or were found late before, can change an alert.
        open_ids = late_line_audit(own, max_lag_days).select("transaction_id").union(
            old.join(own, "transaction_id", "left_semi").select("transaction_id")).distinct()
        now = late_line_audit(seen.join(open_ids, "transaction_id", "left_semi"), max_lag_days)
        before = old.join(open_ids, "transaction_id", "left_semi").select(
            "transaction_id", F.struct(*values).alias("old"))
        both = now.select("transaction_id", F.struct(*values).alias("new")).join(before, "transaction_id", "full")
        changed = both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
            "transaction_id", F.coalesce("new", "old").alias("alert"), F.col("new").isNotNull().alias("raised"))
        _add_batch(changed.select("transaction_id", "alert.*", "raised"), alert_path, batch_id)

    run_stream(feed_stream(spark, source or table_path(data_dir, "txn_lines"), max_files_per_trigger), on_batch,
               f"{root}/_progress")
    alerts = _latest(_batches(spark, alert_path, ALL_BATCHES, ALERTS), "transaction_id")
    return alerts.where("raised").select("transaction_id", *values)


# Arrival monitor ----------------------------------------------------------------------

COUNTS = ["rows", "edi_rows", "portal_rows", "manual_rows", "cancel_rows"]
ARRIVALS = f"window_start timestamp, transaction_id string, {', '.join(f'{c} long' for c in COUNTS)}, batch long, load_month string"
WINDOWS = ("window_start timestamp, rows long, distinct_ids long, repeat_rows long, edi_rows long, portal_rows long, "
           "manual_rows long, cancel_rows long, closed boolean, corrected boolean, batch long")


def _arrivals_by_id(rows: DataFrame) -> DataFrame:
    """Arrivals per hour of load time and id."""
    return rows.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), *[count_if(F.col("source_system") == name).alias(f"{name.lower()}_rows")
                                           for name in ("EDI", "PORTAL", "MANUAL")],
        count_if(F.col("line_status") == "CANCELLED").alias("cancel_rows"))


def _windows(arrivals: DataFrame) -> DataFrame:
    totals = arrivals.groupBy("window_start", "transaction_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    g = totals.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in COUNTS], F.count("transaction_id").alias("distinct_ids"))
    return g.select("window_start", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeat_rows"),
                    "edi_rows", "portal_rows", "manual_rows", "cancel_rows")


def hourly_arrivals(rows: DataFrame) -> DataFrame:
    """Hourly windows of load time: rows, distinct ids, repeats, rows per source and cancellations."""
    return _windows(_arrivals_by_id(rows))


def arrival_monitor_from_stream(spark: SparkSession, data_dir: str, root: str, source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly windows of the feed's arrival, kept current as lines stream in.

    ``root/windows`` has a row for each time a window changed.  A window is ``closed`` once rows of a later hour have
    come; rows that come for it afterwards open it again, and it is closed with the ``corrected`` counts.
    """
    arrivals_path, windows_path = f"{root}/arrivals", f"{root}/windows"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(utc_date(F.col("window_start")), "month").cast("string")
        own = _arrivals_by_id(batch).withColumn("load_month", month)
        _add_batch(own, arrivals_path, batch_id, ("load_month",))
        arrivals = _batches(spark, arrivals_path, batch_id + 1, ARRIVALS)
        hours = arrivals.where(F.col("batch") == batch_id).select("window_start", "load_month").distinct()
        touched = reliable_checkpoint(hours)
        months = [r.load_month for r in touched.select("load_month").distinct().collect()]
        known = _latest(_batches(spark, windows_path, batch_id, WINDOWS), "window_start")
        last_hour = touched.select("window_start").union(known.select("window_start")).agg(F.max("window_start")).first()[0]
        counted = _windows(arrivals.where(F.col("load_month").isin(months)).join(touched, ["window_start", "load_month"], "left_semi"))
        closed_before = known.where("closed").select("window_start", F.lit(True).alias("corrected"))
        counted = counted.join(closed_before, "window_start", "left").withColumn("corrected", F.coalesce("corrected", F.lit(False)))
        waiting = known.where(~F.col("closed")).join(touched, "window_start", "left_anti").select(*counted.columns)
        closes = F.col("window_start") < F.lit(last_hour)
        changed = counted.withColumn("closed", closes).unionByName(waiting.withColumn("closed", closes).where("closed"))
        _add_batch(changed, windows_path, batch_id)

    run_stream(feed_stream(spark, source or table_path(data_dir, "txn_lines"), max_files_per_trigger), on_batch,
               f"{root}/_progress")
    return _latest(_batches(spark, windows_path, ALL_BATCHES, WINDOWS), "window_start").drop("closed", "corrected", "batch")


# SQL statements of the streamed results once the whole feed is consumed ----------------

STREAMING_CAMPAIGN_ACCRUAL_SQL = with_star("""
SELECT rebate_promo_id, year, month, count(*) FILTER (WHERE rebate_amount > 0) AS redeemed_lines,
       CAST(sum(rebate_amount) AS DOUBLE) AS accrued_rebate
FROM fact WHERE rebate_promo_id IS NOT NULL GROUP BY rebate_promo_id, year, month""")

STREAMING_FEED_ARRIVAL_MONITOR_SQL = """
SELECT window_start, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_ids,
       count(*) - count(DISTINCT transaction_id) AS repeat_rows,
       count(*) FILTER (WHERE source_system = 'EDI') AS edi_rows,
       count(*) FILTER (WHERE source_system = 'PORTAL') AS portal_rows,
       count(*) FILTER (WHERE source_system = 'MANUAL') AS manual_rows,
       count(*) FILTER (WHERE line_status = 'CANCELLED') AS cancel_rows
FROM (SELECT *, date_trunc('hour', timezone('UTC', loaded_at)) AS window_start FROM txn_lines)
GROUP BY window_start"""
