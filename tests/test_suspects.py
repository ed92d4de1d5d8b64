"""Orders keyed twice, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from waterline.operators.suspects import duplicate_order_suspects

from rows import d, ts

SCHEMA = ("transaction_id string, transaction_date date, loaded_at timestamp, source_system string, distributor_id string, "
          "product_id string, quantity_boxes int, discount_pct decimal(9,4), net_revenue decimal(18,2)")


def _entry(tid, day, source="EDI", boxes=2, discount="0.1200"):
    day = d(day) if isinstance(day, str) else day
    return (tid, day, ts(day.isoformat(), 6), source, "DST-0001", "SKU-00001", boxes, Decimal(discount), Decimal("10.00"))


def test_only_the_same_order_within_the_days_is_suspected(spark):
    rows = [_entry("A", "2025-03-10"), _entry("B", "2025-03-12", "MANUAL"), _entry("C", "2025-03-16"),
            _entry("D", "2025-03-12", boxes=3), _entry("E", "2025-03-12", discount="0.1300"), _entry("F", "2025-03-12")]
    found = duplicate_order_suspects(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.transaction_id, r.repeats_id, r.days_apart, r.other_source) for r in found} == {
        ("B", "A", 2, True), ("F", "B", 0, True)}
    assert all(0 < r.certainty < 1 for r in found)
    assert duplicate_order_suspects(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_of_days_miss_and_repeat_nothing(spark):
    days = [d("2025-01-01") + dt.timedelta(days=3 * i) for i in range(100)]
    found = duplicate_order_suspects(spark.createDataFrame([_entry(f"T{i:03d}", day) for i, day in enumerate(days)], SCHEMA))
    assert sorted(map(tuple, found.select("transaction_id", "repeats_id").collect())) == [
        (f"T{i:03d}", f"T{i - 1:03d}") for i in range(1, 100)]
    assert found.where(F.col("days_apart") != 3).count() == 0
