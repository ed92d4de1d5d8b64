"""Jobs that rewrite stored results: stops inside a merge, frozen quarters, year rebuilds and repairs."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from waterline.operators import closing
from waterline.operators.closing import QUARANTINE_REPAIR_REPLAY_SQL, repaired_lines
from waterline.operators.fact import build_fact, prepare_masters
from waterline.operators.lines import CURRENT_COLUMNS, current_versions
from waterline.plans import jobs, runs, store
from waterline.schemas import MASTER_SCHEMAS
from waterline.session import fresh_folder
from waterline.sources.tables import Masters, read_lines, read_masters, table_path

from compare import assert_same_rows, duck_connection
from rows import line, lines_df, partners_df, skus_df, ts


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def dearer(spark, data_root):
    """A copy of the smallest tables in which every list price is doubled."""
    source, target = f"{data_root}/sf0.001", fresh_folder(spark, "dearer")
    read_lines(spark, source).write.parquet(table_path(target, "txn_lines"))
    for name, df in read_masters(spark, source).as_dict().items():
        if name == "sku_master":
            df = df.withColumn("list_price_per_lens", (F.col("list_price_per_lens") * 2).cast("decimal(12,4)"))
        df.write.parquet(table_path(target, name))
    return target


@pytest.mark.parametrize("writes_before_stop", [0, 1, 2, 3])
def test_a_merge_stopped_at_any_write_is_completed(spark, data_root, monkeypatch, writes_before_stop):
    data_dir = f"{data_root}/sf0.001"
    lines, masters = read_lines(spark, data_dir), read_masters(spark, data_dir)
    late = F.col("loaded_at") >= F.to_timestamp(F.lit("2026-07-01T00:00:00Z"))
    facts = store.FactStore(spark, fresh_folder(spark, "stopped"), buckets=2)
    facts.merge(lines.where(~late), masters)
    before = dict((tuple(r[:2]), r[2]) for r in facts.fact().groupBy("year", "quarter").agg(F.sum("net_revenue")).collect())

    real, done = store.replace_parts, []

    def stopping(*args):
        if len(done) == writes_before_stop:
            raise RuntimeError("stopped")
        done.append(real(*args))

    def stop_refresh(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "replace_parts", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        facts.merge(lines.where(late), masters, stop_refresh)
    monkeypatch.setattr(store, "replace_parts", real)

    refreshed = set()
    facts.merge(lines.where(late), masters, lambda _, quarters: refreshed.update(quarters))
    full = build_fact(lines, masters)
    assert _rows(facts.fact()) == _rows(full.fact)
    assert _rows(facts.quarantine()) == _rows(full.quarantine)
    after = facts.fact().groupBy("year", "quarter").agg(F.sum("net_revenue")).collect()
    assert {tuple(r[:2]) for r in after if before.get(tuple(r[:2])) != r[2]} <= refreshed


def test_closed_quarters_stay_as_they_were(spark, data_root, dearer):
    root = fresh_folder(spark, "close")
    first = {r[:2]: r for r in jobs.close_quarters(spark, f"{data_root}/sf0.001", root).collect()}
    again = {r[:2]: r for r in jobs.close_quarters(spark, dearer, root).collect()}
    q1 = (2025, 1)
    assert again[q1].closed_revenue == first[q1].closed_revenue
    assert again[q1].current_revenue > first[q1].current_revenue
    assert all(r.closed_revenue + r.added_revenue + r.removed_revenue + r.corrected_revenue == r.current_revenue
               for r in again.values())


def test_rebuilding_one_year_leaves_the_other(spark, data_root, dearer):
    root = fresh_folder(spark, "star")
    jobs.write_star_schema(spark, f"{data_root}/sf0.001", root)
    old = build_fact(read_lines(spark, dearer), read_masters(spark, f"{data_root}/sf0.001")).fact
    new = build_fact(read_lines(spark, dearer), read_masters(spark, dearer)).fact
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    result = jobs.rebuild_fact_year(spark, dearer, root, 2025)
    assert _rows(result.where("year = 2025")) == _rows(new.where("year = 2025"))
    assert _rows(result.where("year = 2026")) == _rows(old.where("year = 2026"))
    assert spark.read.parquet(f"{root}/quarantine").count() == quarantined


def test_only_mistyped_lines_are_repaired(spark):
    lines = lines_df(spark, [
        line("T1", product=" sku-00001 ", disc=14.2), line("T2", distributor="dst-0002"), line("T3", disc=100.0),
        line("T4", product="sku-00001", status="CANCELLED"), line("T5", product="SKU-9"), line("T6", product=None),
        line("T7", disc=14.0), line("T7", disc=14.0, qty=5), line("T8", product="sku-00001", qty=0)])
    out = repaired_lines(current_versions(lines).select(*CURRENT_COLUMNS), skus_df(spark), partners_df(spark)).collect()
    found = {r.transaction_id: r for r in out}
    assert {t for t, r in found.items() if r.reason is None} == {"T1", "T2"}
    assert found["T1"].repairs == ["discount_pct", "product_id"] and found["T1"].product_id == "SKU-00001"
    assert found["T1"].discount_pct == pytest.approx(0.142)
    assert found["T2"].repairs == ["distributor_id"]
    assert found["T7"].reason == "conflict" and found["T8"].reason == "bad_quantity"


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_repaired_lines_equal_sql(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    repaired = runs.quarantine_repair_replay(spark, data_dir).select(
        "transaction_id", "repairs", "product_id", "distributor_id", "discount_pct")
    assert_same_rows(repaired, duck_connection(data_dir).execute(QUARANTINE_REPAIR_REPLAY_SQL))


def _files(root: str) -> set[str]:
    return {str(p.relative_to(root)) for p in Path(root).rglob("*.parquet")}


def test_a_small_batch_rewrites_only_what_it_touches(spark, monkeypatch):
    masters = Masters(**{name: spark.createDataFrame([], schema) for name, schema in MASTER_SCHEMAS.items()})
    masters = replace(masters, sku_master=skus_df(spark), channel_partners=partners_df(spark))
    facts = store.FactStore(spark, fresh_folder(spark, "small-batch"), buckets=1)
    facts.merge(lines_df(spark, [
        line("T1", date="2025-02-10", loaded=ts("2025-02-11")), line("T2", date="2025-05-10", loaded=ts("2025-05-11")),
        line("T3", date="2025-05-10", loaded=ts("2025-05-12"), qty=0),
        line("T4", date="2025-08-10", loaded=ts("2025-08-11"), qty=0)]), masters)
    before = _files(facts.root)
    assert facts.merge(lines_df(spark, [line("T2", date="2025-05-10", loaded=ts("2025-08-12"), qty=7)]), masters) == [(2025, 2)]
    after = _files(facts.root)
    gone = {name.rsplit("/", 1)[0] for name in before - after}
    assert gone == {"fact/year=2025/quarter=2"}
    assert not any(name.startswith("changes/") for name in after)
    assert {(r.transaction_id, r.quantity_boxes) for r in facts.fact().collect()} == {("T1", 2), ("T2", 7)}

    # Moved to another quarter, rejected, mended: each id stays in one place.
    facts.merge(lines_df(spark, [line("T1", date="2025-08-01", loaded=ts("2025-09-01")),
                                 line("T2", date="2025-05-10", loaded=ts("2025-09-01"), status="CANCELLED"),
                                 line("T3", date="2025-05-10", loaded=ts("2025-09-01"))]), masters)
    assert {(r.transaction_id, r.quarter) for r in facts.fact().collect()} == {("T1", 3), ("T3", 2)}
    assert {(r.transaction_id, r.reason) for r in facts.quarantine().collect()} == {("T2", "cancelled"), ("T4", "bad_quantity")}

    # Small files of the state are gathered into one, and no id is forgotten.
    monkeypatch.setattr(store, "MAX_SMALL_FILES", 1)
    facts.merge(lines_df(spark, [line("T1", date="2025-08-01", loaded=ts("2025-08-30"), qty=9)]), masters)
    assert len([name for name in _files(facts.root) if name.startswith("state/")]) == 2
    assert {(r.transaction_id, r.quantity_boxes) for r in facts.fact().collect()} == {("T1", 2), ("T3", 2)}


def _small_masters(spark):
    masters = Masters(**{name: spark.createDataFrame([], schema) for name, schema in MASTER_SCHEMAS.items()})
    return replace(masters, sku_master=skus_df(spark), channel_partners=partners_df(spark))


def test_the_state_holds_an_agreed_version_once(spark):
    facts = store.FactStore(spark, fresh_folder(spark, "compact"), buckets=1)
    facts.merge(lines_df(spark, [line("T1"), line("T2", qty=1), line("T2", qty=2), line("T3"), line("T3")]), _small_masters(spark))
    state = {r.transaction_id: r for r in spark.read.parquet(facts.state_path).collect()}
    assert {i for i, r in state.items() if r.bottom is not None} == {"T2"}
    # A second version of the same time disagrees with what was stored, and a later one settles it.
    facts.merge(lines_df(spark, [line("T1", qty=9), line("T2", qty=5, loaded=ts("2025-06-01"))]), _small_masters(spark))
    assert {(r.transaction_id, r.quantity_boxes) for r in facts.fact().collect()} == {("T2", 5), ("T3", 2)}
    assert [tuple(r[:2]) for r in facts.quarantine().collect()] == [("T1", "conflict")]


def test_a_stop_after_the_state_grew_loses_no_version(spark, monkeypatch):
    monkeypatch.setattr(store, "MAX_SMALL_FILES", 0)
    masters, facts = _small_masters(spark), store.FactStore(spark, fresh_folder(spark, "grown"), buckets=1)
    facts.merge(lines_df(spark, [line("T1")]), masters)

    def stop(*_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        facts.merge(lines_df(spark, [line("T1", qty=7, loaded=ts("2025-06-01")), line("T2")]), masters, stop)
    # An older version comes last: the later one must still be known.
    facts.merge(lines_df(spark, [line("T1", qty=3, loaded=ts("2025-05-01"))]), masters)
    assert {(r.transaction_id, r.quantity_boxes) for r in facts.fact().collect()} == {("T1", 7), ("T2", 2)}


def test_new_quarters_are_written_once_and_survive_a_stop(spark, data_root, monkeypatch):
    lines, masters = read_lines(spark, f"{data_root}/sf0.001"), read_masters(spark, f"{data_root}/sf0.001")
    facts = store.FactStore(spark, fresh_folder(spark, "moved"), buckets=2)
    replaced, replace_parts, move, moved = [], store.replace_parts, store.FactStore._move_files, []

    def recording(*args):
        replaced.append(args[2])
        replace_parts(*args)

    def stopping(self, source, target):
        if len(moved) == 2:
            raise RuntimeError("stopped")
        moved.append(move(self, source, target))

    monkeypatch.setattr(store, "replace_parts", recording)
    monkeypatch.setattr(store.FactStore, "_move_files", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        facts.merge(lines, masters)
    monkeypatch.setattr(store.FactStore, "_move_files", move)
    facts.recover()
    assert facts.fact_path not in replaced
    assert _rows(facts.fact()) == _rows(build_fact(lines, masters).fact)


def test_closed_lines_compare_only_ids_that_come_more_than_once(spark, data_root, monkeypatch):
    compared, real = [], closing.line_state

    def recording(rows, **more):
        compared.extend(r.transaction_id for r in rows.select("transaction_id").collect())
        return real(rows, **more)

    monkeypatch.setattr(closing, "line_state", recording)
    masters = replace(read_masters(spark, f"{data_root}/sf0.001"), sku_master=skus_df(spark), channel_partners=partners_df(spark))
    after = ts("2025-05-01")
    rows = [line("T1"), line("T2"), line("T2", qty=5, loaded=after), line("T3", loaded=after)]
    closed = closing.closed_lines(lines_df(spark, rows), prepare_masters(masters))
    assert sorted(r.transaction_id for r in closed.collect()) == ["T1", "T2"]
    assert compared == ["T2"]
