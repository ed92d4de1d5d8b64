"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from waterline.schemas import CHANNEL_PARTNERS, SKU_MASTER, TXN_LINES

UTC = dt.timezone.utc


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def line(tid, date="2025-03-10", loaded=None, product="SKU-00001", distributor="DST-0001", qty=2, disc=0.12,
         redeemed=False, status="BOOKED", source="EDI", remarks=None):
    return (tid, d(date), loaded or ts(date, 6), product, distributor, qty, disc, redeemed, status, source, remarks)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, TXN_LINES)


def skus_df(spark):
    return spark.createDataFrame([
        ("SKU-00001", "Aquavia Daily 30pk", "Aquavia", "Sphere", "Daily", Decimal("1.2103"), Decimal("0.4000"),
         d("2020-01-01")),
        ("SKU-00002", "Lumora Toric, \"Pro\" Édition", "Lumora", "Toric", "Monthly", Decimal("3.5000"), None,
         d("2021-01-01")),
    ], SKU_MASTER)


def partners_df(spark):
    return spark.createDataFrame([
        ("DST-0001", "Northwind Optics", "Tier 1", "North", None, d("2019-01-01")),
        ("DST-0002", "Southgate Vision", "Tier 3", "South", "Group A", d("2019-01-01")),
    ], CHANNEL_PARTNERS)
