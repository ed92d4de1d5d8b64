"""Rows at the edge of what reports and files must handle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType

from waterline.operators import findings
from waterline.session import fresh_folder
from waterline.sources import files


def test_csv_keeps_outer_white_space(spark):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    rows = [(" lead", "trail "), ("tab\t", ""), (None, " ")]
    path = fresh_folder(spark, "white-space")
    files.write_csv(spark.createDataFrame(rows, schema), path)
    assert {tuple(r) for r in files.read_csv(spark, path, schema).collect()} == set(rows)


def test_inverted_contract_is_its_own_chain(spark):
    day = dt.date
    rows = [("C1", "D", day(2025, 1, 1), day(2025, 6, 30)), ("C2", "D", day(2025, 7, 1), day(2025, 12, 31)),
            ("C3", "D", day(2025, 7, 1), day(2025, 6, 30))]
    df = spark.createDataFrame(rows, "contract_id string, distributor_id string, start_date date, end_date date")
    got = {r.contract_id: (r.chain_id, r.position) for r in findings.contract_chain_history(df).collect()}
    assert got == {"C1": ("C1", 1), "C2": ("C1", 2), "C3": ("C3", 1)}


def test_half_year_change_is_null_beside_a_zero(spark):
    rows = [("A", 2025, 1, 10, 20.0), ("A", 2025, 7, 10, 0.0), ("B", 2025, 2, 10, 20.0), ("B", 2025, 8, 10, 30.0)]
    fact = spark.createDataFrame(rows, "family string, year int, month int, total_lenses long, net_revenue double") \
        .selectExpr("family", "year", "month", "total_lenses", "cast(net_revenue as decimal(18,2)) AS net_revenue")
    got = {r.family: r.asp_change_pct for r in findings.half_year_price_change(fact).collect()}
    assert got["A"] is None and abs(got["B"] - 50) < 1e-9
