"""Ties round away from zero, the feed lists every finding, and forecasts do not look ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from waterline.functions.numeric import index_to, ratio
from waterline.operators import growth, reports
from waterline.plans import runs


def _fact(spark):
    """400 invented lines of one quarter; 29 have a rebate and a discount below 10 %."""
    few = F.col("id") < 29
    money, rate = "decimal(18,2)", "decimal(9,4)"
    return spark.range(400).select(
        F.lit(2025).alias("year"), F.lit(1).alias("quarter"), F.lit(90).alias("total_lenses"),
        *[F.lit("10").cast(money).alias(c) for c in ("net_revenue", "gross_revenue", "gross_margin")],
        F.when(few, 5).otherwise(0).cast(money).alias("rebate_amount"), F.lit("0.5").cast(rate).alias("margin_pct"),
        F.when(few, F.lit("0.05")).otherwise(F.lit("0.11")).cast(rate).alias("discount_pct"),
        F.when(few, "A").otherwise("B").alias("distributor_name"))


def test_shares_round_on_exact_values(spark):
    fact = _fact(spark)
    assert reports.quarterly_kpis(fact).first().rebate_redemption_pct == 7.3
    assert {r.discount_band: r.pct_of_total for r in reports.discount_bands(fact).collect()} == {
        "< 10%": 7.3, "10-13%": 92.8}
    assert reports.concentration_hhi(fact).first().largest_share_pct == 92.75


def test_index_of_periodic_averages_keeps_its_tie(spark):
    units = spark.createDataFrame([(201, 300, 2, 3)], "net long, lenses long, all_net long, all_lenses long")
    own, portfolio = (ratio(F.col(net).cast("decimal(20,2)"), F.col(lenses).cast("decimal(18,0)"))
                      for net, lenses in (("net", "lenses"), ("all_net", "all_lenses")))
    row = units.select(index_to(own, portfolio).alias("i")).first()
    assert row.i == 101.0


def test_feed_carries_every_finding(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = sorted((r.finding, r.subject) for r in runs.dashboard_findings(spark, data_dir).collect())
    feed = runs.dashboard_feed(spark, data_dir).first()
    assert len(feed.recommendations) > 5
    assert sorted([(r.i, r.t) for r in feed.insights] + [(r.a, r.t) for r in feed.recommendations]) == found


def test_forecast_is_close_and_ignores_the_held_back_months(spark, data_root):
    fact = runs._stored_fact(spark, f"{data_root}/sf0.01")[0]
    rows = growth.family_volume_forecast(fact).collect()
    held = [r for r in rows if r.held_back]
    assert sum(abs(r.forecast_volume - r.actual_volume) for r in held) <= 0.2 * sum(r.actual_volume for r in held)
    assert all(r.forecast_volume >= 0 and (r.actual_volume is None) != r.held_back for r in rows)

    late = F.col("transaction_date") >= "2026-10-01"
    changed = fact.withColumn("total_lenses", F.when(late, F.col("total_lenses") * 7).otherwise(F.col("total_lenses")))
    again = {(r.family, r.year, r.month): r.forecast_volume
             for r in growth.family_volume_forecast(changed).collect() if r.held_back}
    assert again == {(r.family, r.year, r.month): r.forecast_volume for r in held}
