"""Figures at quarter closes, nowcasts, lapse chances, and rounding just below a tie."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from waterline.functions.numeric import round_quotient
from waterline.operators import channel, closing
from waterline.operators.fact import prepare_masters
from waterline.plans import jobs, runs
from waterline.plans.frozen import FrozenQuarters
from waterline.session import fresh_folder, reliable_checkpoint
from waterline.sources.tables import read_lines, read_masters


def test_quotients_are_rounded_once(spark):
    cases = [("7249960", "100000000", 1, 100, 7.2), ("40499996", "10000000", 1, 1, 4.0), ("4999999", "10000000000", 1, 100, 0.0),
             ("5", "2", 0, 1, 3.0), ("-5", "2", 0, 1, -3.0), ("1", "-8", 2, 1, -0.13), ("0.01", "0.08", 2, 1, 0.13), ("1", "0", 1, 1, None)]
    for num, den, places, times, want in cases:
        one = spark.range(1).select(round_quotient(F.lit(num).cast("decimal(18,4)"), F.lit(den).cast("decimal(18,4)"), places, times))
        assert one.first()[0] == want, (num, den)


def test_nowcast_is_close_and_ignores_later_rows(spark, data_root):
    lines, masters = read_lines(spark, f"{data_root}/sf0.01"), prepare_masters(read_masters(spark, f"{data_root}/sf0.01"))

    def nowcast(lines):
        return closing.open_quarter_nowcast(reliable_checkpoint(closing.amounts_by_close(lines, masters)))

    rows = sorted(nowcast(lines).collect())
    for value, most in (("revenue", 0.005), ("rebate", 0.01)):
        off = sum(abs(r[f"estimated_{value}"] - float(r[f"current_{value}"])) for r in rows[2:])
        assert off <= most * float(sum(r[f"current_{value}"] for r in rows[2:]))
    later = F.col("loaded_at") >= F.to_timestamp(F.lit("2026-04-15T00:00:00Z"))
    changed = lines.withColumn("quantity_boxes", F.when(later, 50).otherwise(F.col("quantity_boxes")))
    for r, again in zip(rows[:5], sorted(nowcast(changed).collect())):
        assert tuple(r)[:6] == tuple(again)[:6]


def test_lapse_chances_are_calibrated_and_ignore_the_held_back_days(spark, data_root):
    fact = runs._stored_fact(spark, f"{data_root}/sf0.01")[0]
    rows = {r[:2]: r for r in channel.distributor_lapse_risk(fact).collect()}
    held = [r for r in rows.values() if r.lapsed is not None]
    share = sum(r.lapsed for r in held) / len(held)
    assert abs(sum(r.past_probability for r in held) / len(held) - share) < 0.05
    assert sum((r.past_probability - r.lapsed) ** 2 for r in held) / len(held) < share * (1 - share)
    assert all(0 <= r.lapse_probability <= 1 for r in rows.values())
    last = F.col("transaction_date") == F.max("transaction_date").over(channel.all_rows())
    kept = fact.withColumn("last", last).where("last OR transaction_date <= '2026-10-02'").drop("last")
    for r in channel.distributor_lapse_risk(kept).collect():
        assert r.past_probability == rows[r[:2]].past_probability


def test_a_stopped_freeze_leaves_no_trace_and_empty_quarters_stay_closed(spark):
    frozen = FrozenQuarters(spark, fresh_folder(spark, "frozen"), "year int, quarter int, amount int")
    rows = spark.createDataFrame([(2025, 1, 7)], frozen.schema)
    quarters = spark.createDataFrame([(2025, 1), (2025, 2)], "year int, quarter int")
    with pytest.raises(Exception, match="stopped"):
        frozen.freeze(rows, quarters.withColumn("quarter", F.raise_error(F.lit("stopped")).cast("int")))
    assert frozen.rows().collect() == [] and frozen.still_open(rows).count() == 1
    frozen.freeze(rows, quarters)
    late = spark.createDataFrame([(2025, 1, 8), (2025, 2, 9), (2025, 3, 10)], frozen.schema)
    assert [tuple(r) for r in frozen.rows().collect()] == [(2025, 1, 7)]
    assert [r.amount for r in frozen.still_open(late).collect()] == [10]


def test_issued_statements_stay_and_later_ones_settle_against_them(spark, data_root):
    source, early, root = f"{data_root}/sf0.001", fresh_folder(spark, "early"), fresh_folder(spark, "settlement")
    masters = read_masters(spark, source).as_dict()
    for name, df in masters.items():
        df.write.parquet(f"{early}/{name}.parquet")
    cut = F.to_timestamp(F.lit("2025-12-01T00:00:00Z"))
    read_lines(spark, source).where(F.col("loaded_at") < cut).withColumn(
        "quantity_boxes", F.col("quantity_boxes") * F.month("transaction_date")).write.parquet(f"{early}/txn_lines.parquet")
    first = {r[:3]: r for r in jobs.settle_growth_rebates(spark, early, root).collect() if r[1:3] <= (2025, 3)}
    second = {r[:3]: r for r in jobs.settle_growth_rebates(spark, source, root).collect()}
    fresh = {r[:3]: r for r in runs.growth_rebate_settlement(spark, source).collect()}
    assert sum(r.earned for r in first.values()) > 0
    assert all(second[k] == r for k, r in first.items())
    assert set(second) == set(fresh) and {k[1:] for k in second} > {k[1:] for k in first}
    for (distributor, year, quarter), r in second.items():
        paid = sum(o.payable for k, o in second.items() if k[0] == distributor and k[1:] <= (year, quarter))
        assert paid == r.paid_to_date and r.earned + r.adjustment == r.payable
        assert (year, quarter) <= (2025, 3) or r.paid_to_date == fresh[distributor, year, quarter].paid_to_date
