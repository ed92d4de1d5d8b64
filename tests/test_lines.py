"""Version resolution, validation, late arrivals and the change log on hand-built lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from waterline.operators import lines as L

from rows import line, lines_df, partners_df, skus_df, ts


def _by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def test_copies_corrections_and_ties(spark):
    rows = [
        line("TXN-1"), line("TXN-1"),                                      # exact copy
        line("TXN-2", qty=2), line("TXN-2", qty=5, loaded=ts("2025-03-12")),  # later correction
        line("TXN-3", qty=2), line("TXN-3", qty=3),                        # same load time, different quantity
        line("TXN-4", remarks="a"), line("TXN-4", remarks=None),           # tie that differs only by a null
    ]
    out = _by_id(L.current_line_versions(lines_df(spark, rows)))
    assert (out["TXN-1"]["version_count"], out["TXN-1"]["conflict"]) == (1, False)
    assert (out["TXN-2"]["version_count"], out["TXN-2"]["quantity_boxes"]) == (2, 5)
    assert out["TXN-2"]["loaded_at"].date().isoformat() == "2025-03-12"
    assert out["TXN-3"]["conflict"] and out["TXN-3"]["quantity_boxes"] is None
    assert out["TXN-3"]["transaction_date"] is None and out["TXN-3"]["version_count"] == 2
    assert out["TXN-4"]["conflict"]


def test_first_broken_rule(spark):
    rows = [
        line("TXN-1", qty=2), line("TXN-1", qty=3),                # conflict
        line("TXN-2", status="CANCELLED", product="nope"),         # cancelled wins over unknown product
        line("TXN-3", product="SKU-00001 "),                       # trailing space is unknown
        line("TXN-4", product="sku-00001"),                        # lower case is unknown
        line("TXN-5", distributor=None),
        line("TXN-6", qty=-1), line("TXN-7", qty=None), line("TXN-8", qty=0),
        line("TXN-9", disc=14.2), line("TXN-10", disc=None), line("TXN-11", disc=1.0), line("TXN-12", disc=-0.01),
        line("TXN-13"),                                           # valid
    ]
    checked = L.with_rejection_reason(L.current_versions(lines_df(spark, rows)), skus_df(spark), partners_df(spark))
    reasons = {r["transaction_id"]: r["reason"] for r in checked.collect()}
    assert reasons == {
        "TXN-1": "conflict", "TXN-2": "cancelled", "TXN-3": "unknown_product", "TXN-4": "unknown_product",
        "TXN-5": "unknown_distributor", "TXN-6": "bad_quantity", "TXN-7": "bad_quantity", "TXN-8": "bad_quantity",
        "TXN-9": "bad_discount", "TXN-10": "bad_discount", "TXN-11": "bad_discount", "TXN-12": "bad_discount",
        "TXN-13": None}


def test_late_lines_use_first_arrival_and_utc_dates(spark):
    rows = [
        line("TXN-1", date="2025-03-01", loaded=ts("2025-03-15", 23)),   # 14 days: not late
        line("TXN-2", date="2025-03-01", loaded=ts("2025-03-16", 0)),    # 15 days: late
        line("TXN-3", date="2025-03-01", loaded=ts("2025-03-02")),
        line("TXN-3", date="2025-03-01", loaded=ts("2025-05-01")),       # later copy does not make it late
    ]
    out = _by_id(L.late_line_audit(lines_df(spark, rows)))
    assert set(out) == {"TXN-2"}
    assert out["TXN-2"]["lag_days"] == 15 and out["TXN-2"]["month"] == 3


def test_change_log_lists_changed_fields(spark):
    rows = [
        line("TXN-1", qty=2, disc=0.10),
        line("TXN-1", qty=2, disc=0.10),                                  # copy: no version
        line("TXN-1", qty=4, disc=0.10, loaded=ts("2025-03-11")),
        line("TXN-1", qty=4, disc=0.15, status="CANCELLED", loaded=ts("2025-03-12")),
        line("TXN-2"),
    ]
    out = L.line_change_log(lines_df(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["changed"], r["same_load"]) for r in out] == [
        (2, ["quantity_boxes"], False), (3, ["discount_pct", "line_status"], False)]


def test_state_merges_batch_by_batch(spark):
    rows = [line("TXN-1", qty=2), line("TXN-1", qty=5, loaded=ts("2025-03-12")), line("TXN-2"),
            line("TXN-2", qty=7)]
    df = lines_df(spark, rows)
    whole = L.resolve_state(L.line_state(df))
    first, second = df.where(F.col("quantity_boxes") == 2), df.where(F.col("quantity_boxes") != 2)
    merged = L.resolve_state(L.merge_line_state(L.line_state(first), L.line_state(second)))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect()))


def test_versions_gathered_by_quarter_are_the_current_ones(spark):
    rows = [line("T1"), line("T2", qty=1), line("T2", qty=2, loaded=ts("2025-05-01")), line("T3"), line("T3"),
            line("T4", qty=1), line("T4", qty=2), line("T5", remarks="late")]
    df = lines_df(spark, rows)
    gathered = L.current_versions_by_quarter(df)
    assert sorted(gathered.drop("_quarter").collect(), key=str) == sorted(L.current_versions(df).collect(), key=str)
    # Resolving once more by id would be a second shuffle of all rows: here they are only gathered.
    assert gathered._jdf.queryExecution().optimizedPlan().toString().startswith("RebalancePartitions")


def test_only_ids_that_come_more_than_once_are_compared(spark, monkeypatch):
    rows = [line("T1"), line("T2", qty=1), line("T2", qty=2, loaded=ts("2025-05-01")), line("T3", qty=1), line("T3", qty=2)]
    compared, real = [], L.line_state

    def recording(lines, **more):
        compared.extend(r.transaction_id for r in lines.select("transaction_id").collect())
        return real(lines, **more)

    monkeypatch.setattr(L, "line_state", recording)
    df = lines_df(spark, rows)
    got = L.current_versions(df)
    assert sorted(compared) == ["T2", "T2", "T3", "T3"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, L.resolve_state(real(df)).collect()), key=str)


def test_current_versions_of_ids_that_ever_met_a_condition(spark):
    rows = [line("T1"), line("T2", date="2026-03-10"), line("T3"), line("T3", date="2026-03-10"), line("T4"), line("T4", qty=5)]
    got = L.current_versions(lines_df(spark, rows), ever=F.year("transaction_date") == 2025)
    assert sorted((r.transaction_id, str(r.transaction_date), r.conflict) for r in got.collect()) == [
        ("T1", "2025-03-10", False), ("T3", "2026-03-10", False), ("T4", "None", True)]
