"""Streams that are stopped after any write give the full result once they are started again."""

from __future__ import annotations

import pytest

from waterline.operators.lines import late_line_audit
from waterline.session import fresh_folder
from waterline.sources.tables import read_lines
from waterline.streaming import feed

from rows import line, lines_df, ts


def _rows(df):
    return sorted(map(tuple, df.collect()))


JOBS = {"alerts": (feed.late_line_alerts_from_stream, late_line_audit), "arrivals": (feed.arrival_monitor_from_stream, feed.hourly_arrivals)}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_stops_after_each_write_lose_and_repeat_nothing(spark, data_root, monkeypatch, job):
    run, expected = JOBS[job]
    lines, source, root = read_lines(spark, f"{data_root}/sf0.001"), fresh_folder(spark, "landing"), fresh_folder(spark, job)
    lines.repartition(2, "transaction_id", "loaded_at").write.parquet(source)
    real, written = feed._add_batch, 0

    def stopping(*args):
        nonlocal written
        real(*args)
        written += 1
        raise RuntimeError("stopped")

    for stop in range(2):
        # The first write of a batch is repeated after each stop; the second run is stopped there again.
        monkeypatch.setattr(feed, "_add_batch", stopping)
        with pytest.raises(Exception, match="stopped"):
            run(spark, "", root, source=source, max_files_per_trigger=1)
    calls = 0

    def stopping_late(*args):
        nonlocal calls
        real(*args)
        calls += 1
        if calls == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(feed, "_add_batch", stopping_late)
    with pytest.raises(Exception, match="stopped"):
        run(spark, "", root, source=source, max_files_per_trigger=1)
    monkeypatch.setattr(feed, "_add_batch", real)
    assert _rows(run(spark, "", root, source=source, max_files_per_trigger=1)) == _rows(expected(lines))


def _stream(spark, run, batches):
    """Run the job after each batch of lines has arrived; return its folder and last result."""
    source, root = fresh_folder(spark, "landing"), fresh_folder(spark, "job")
    for rows in batches:
        lines_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        result = run(spark, "", root, source=source)
    return root, result


def test_windows_close_reopen_and_are_corrected(spark):
    at = [ts("2025-03-10", hour) for hour in (6, 7, 8)]
    root, result = _stream(spark, feed.arrival_monitor_from_stream, [
        [line("T1", loaded=at[0])], [line("T2", loaded=at[1])], [line("T1", loaded=at[0]), line("T3", loaded=at[0], source="PORTAL")]])
    log = [(r.batch, r.window_start.hour, r.rows, r.closed, r.corrected) for r in spark.read.parquet(f"{root}/windows").collect()]
    assert sorted(log) == [(0, 6, 1, False, False), (1, 6, 1, True, False), (1, 7, 1, False, False), (2, 6, 3, True, True)]
    assert sorted((r.window_start.hour, r.rows, r.distinct_ids, r.portal_rows) for r in result.collect()) == [(6, 3, 2, 1), (7, 1, 1, 0)]


def test_alerts_are_raised_once_corrected_and_withdrawn(spark):
    late, later, soon = ts("2025-04-20"), ts("2025-05-20"), ts("2025-03-11")
    root, result = _stream(spark, feed.late_line_alerts_from_stream, [
        [line("T1", loaded=later), line("T2", loaded=late), line("T3", loaded=soon)],
        [line("T1", loaded=later), line("T2", loaded=later), line("T3", loaded=later), line("T4", loaded=late)],
        [line("T1", loaded=late), line("T2", loaded=soon)]])
    log = [(r.batch, r.transaction_id, r.raised) for r in spark.read.parquet(f"{root}/alerts").collect()]
    assert sorted(log) == [(0, "T1", True), (0, "T2", True), (1, "T4", True), (2, "T1", True), (2, "T2", False)]
    assert sorted((r.transaction_id, r.lag_days) for r in result.collect()) == [("T1", 41), ("T4", 41)]
