"""Incremental merge and streaming ingest equal a full rebuild, across restarts."""

from __future__ import annotations

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from waterline.operators.fact import build_fact
from waterline.operators.lines import late_line_audit
from waterline.plans.store import merge_batch_into_store
from waterline.session import work_root
from waterline.sources.tables import read_lines, read_masters
from waterline.streaming import feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_feed(spark, data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Write the feed as ``parts`` Parquet folders in load order; return the root and the folders."""
    root = f"{work_root(spark)}/feed-{uuid.uuid4().hex[:8]}"
    lines = read_lines(spark, data_dir)
    ranked = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "transaction_id")))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{root}/staging/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return root, folders


def _publish(spark, folder: str, target: str) -> None:
    """Make one staged part visible to the stream as a single file in ``target``."""
    spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(target)


def test_merge_of_a_later_batch_equals_full_build(spark, data_root):
    data_dir = f"{data_root}/odd"
    lines, masters = read_lines(spark, data_dir), read_masters(spark, data_dir)
    cutoff = F.to_timestamp(F.lit("2026-03-01T00:00:00Z"))
    root = f"{work_root(spark)}/merge-{uuid.uuid4().hex[:8]}"
    store = merge_batch_into_store(spark, root, lines.where(F.col("loaded_at") < cutoff),
                                   lines.where(F.col("loaded_at") >= cutoff), masters)
    full = build_fact(lines, masters)
    assert _rows(store.fact()) == _rows(full.fact)
    assert _rows(store.quarantine()) == _rows(full.quarantine)
    store.merge(lines.where(F.col("loaded_at") >= cutoff), masters)     # the same batch again changes nothing
    assert _rows(store.fact()) == _rows(full.fact)


def test_stream_resumes_after_stops(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root, folders = _split_feed(spark, data_dir, 4)
    source = f"{root}/landing"
    out = f"{root}/ingest"
    # Two stops: the stream sees two parts, then one more, then the last.
    for batch in ([0, 1], [2], [3]):
        for i in batch:
            _publish(spark, folders[i], source)
        store = feed.ingest_feed(spark, data_dir, out, source=source, max_files_per_trigger=1)
    full = build_fact(read_lines(spark, data_dir), read_masters(spark, data_dir))
    assert _rows(store.fact()) == _rows(full.fact)
    assert _rows(store.quarantine()) == _rows(full.quarantine)


def test_streamed_alerts_and_arrivals_match_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root, folders = _split_feed(spark, data_dir, 3)
    source = f"{root}/landing"
    for folder in folders:
        _publish(spark, folder, source)
        alerts = feed.late_line_alerts_from_stream(spark, data_dir, f"{root}/alerts", source=source,
                                                   max_files_per_trigger=1)
        arrivals = feed.arrival_monitor_from_stream(spark, data_dir, f"{root}/arrivals", source=source,
                                                    max_files_per_trigger=1)
    lines = read_lines(spark, data_dir)
    assert _rows(alerts) == _rows(late_line_audit(lines))
    assert _rows(arrivals) == _rows(feed.hourly_arrivals(lines))
