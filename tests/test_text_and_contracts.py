"""List-text parsing, effective-dated lookups and contract chains on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from waterline.functions.text import parse_list_text
from waterline.operators import findings
from waterline.schemas import PARTNER_CONTRACTS

from rows import d


def test_parse_list_text_variants(spark):
    texts = ["['Aquavia', 'Lumora']", '["Kestrel","Solenne"]', "[ 'Clearwave' , 'aerio' ]", "[]",
             "['Orvane', '', 'Brisa']", "[\"O'Neil\"]", "\t['Halcyon']\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_list_text(F.col("t"))).collect()]
    assert got == [["Aquavia", "Lumora"], ["Kestrel", "Solenne"], ["Clearwave", "aerio"], [], ["Orvane", "Brisa"],
                   ["O'Neil"], ["Halcyon"]]


def _contract(cid, dst, start, end, disc="0.1200", status="Active"):
    return (cid, dst, "Name", d(start), d(end), status, Decimal(disc), 1000)


def test_long_and_branching_chains(spark):
    rows = []
    start = dt.date(2010, 1, 1)
    for i in range(9):                       # a chain of nine renewals
        end = start + dt.timedelta(days=364)
        rows.append(_contract(f"C-{i:02d}", "DST-0001", start.isoformat(), end.isoformat()))
        start = end + dt.timedelta(days=1)
    rows += [_contract("B-1", "DST-0002", "2025-01-01", "2025-12-31"),
             _contract("B-3", "DST-0002", "2026-01-01", "2026-06-30"),   # two could follow B-1;
             _contract("B-2", "DST-0002", "2026-01-01", "2026-12-31"),   # the smallest id does
             _contract("X-1", "DST-0003", "2025-01-01", "2025-12-31"),
             _contract("X-2", "DST-0004", "2026-01-01", "2026-12-31")]   # another distributor: no link
    out = {r["contract_id"]: r for r in findings.contract_chain_history(
        spark.createDataFrame(rows, PARTNER_CONTRACTS)).collect()}
    assert out["C-08"]["chain_id"] == "C-00" and out["C-08"]["position"] == 9 and out["C-00"]["chain_length"] == 9
    assert out["B-2"]["chain_id"] == "B-1" and out["B-2"]["position"] == 2
    assert out["B-3"]["chain_id"] == "B-3" and out["B-3"]["chain_length"] == 1
    assert out["X-2"]["chain_id"] == "X-2"


def test_contract_in_force_prefers_latest_start(spark):
    contracts = spark.createDataFrame([
        _contract("K-1", "DST-0001", "2025-01-01", "2026-12-31", "0.1000"),
        _contract("K-2", "DST-0001", "2026-01-01", "2026-06-30", "0.1500"),
        _contract("K-3", "DST-0009", "2026-01-01", "2026-12-31")], PARTNER_CONTRACTS)
    partners = spark.createDataFrame([("DST-0001",), ("DST-0002",)], "distributor_id string")
    out = {r["distributor_id"]: r["contract_id"] for r in findings.active_contract_asof(partners, contracts).collect()}
    assert out == {"DST-0001": "K-2", "DST-0002": None}
    later = {r["distributor_id"]: r["contract_id"]
             for r in findings.active_contract_asof(partners, contracts, "2026-07-01").collect()}
    assert later["DST-0001"] == "K-1"
