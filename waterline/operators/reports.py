"""Rounded pricing, channel and promotion reports over the fact.

Each report is a partial-then-final hash aggregation of the fact on its
report key.  Small lookups (rival benchmark, partners, contracts, campaigns)
are joined *after* aggregation, so the fact is never joined row by row and
revenue is never repeated.  Grand totals come from a window over the
aggregated rows, whose count is bounded by the number of groups.

Rounding is half away from zero on exact decimal values; percentages are
100 x the fraction to one place unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waterline.functions.numeric import (as_double, dec, exact_pct, index_to, mean, pct, ratio, round_quotient, round_to,
                                         rounded_change)
from waterline.functions.rules import concentration_level, price_position, recommendation
from waterline.operators.star_sql import BENCHMARK_CTE, LATEST_CONTRACT_CTE, with_star

SEGMENT = ["lens_type", "replacement"]


def all_rows() -> Window:
    """A window over all rows (used only on aggregated, bounded row sets)."""
    return Window.partitionBy()


def _asp(net: Column, lenses: Column) -> Column:
    return ratio(net, lenses)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# Benchmark ---------------------------------------------------------------

def segment_benchmark(rivals: DataFrame, places: int | None = 4) -> DataFrame:
    """Mean non-null rival price per segment as an exact decimal ``benchmark``.

    ``places`` rounds the mean (the SQL reports use 4); None keeps it unrounded.
    """
    avg = mean("est_wholesale_price")
    bench = F.round(avg, places) if places is not None else avg
    return rivals.groupBy(*SEGMENT).agg(F.count("est_wholesale_price").alias("listings"), bench.alias("benchmark"))


def competitor_benchmark(rivals: DataFrame) -> DataFrame:
    b = segment_benchmark(rivals, 4)
    return b.select(*SEGMENT, "listings", as_double("benchmark").alias("avg_competitor_price"))


# Period KPIs --------------------------------------------------------------

def quarterly_kpis(fact: DataFrame) -> DataFrame:
    """Quarterly KPIs.  The fact holds one row per transaction id, so a line
    count is the distinct transaction count without a second shuffle."""
    g = fact.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_lenses").alias("total_lenses_sold"),
        F.sum("net_revenue").alias("net"),
        F.sum("gross_revenue").alias("gross"),
        mean("discount_pct").alias("disc"),
        F.sum("gross_margin").alias("margin"),
        mean("margin_pct").alias("mpct"),
        F.sum("rebate_amount").alias("rebate"),
        count_if(F.col("rebate_amount") > 0).alias("redeemed"))
    return g.select(
        "year", "quarter", F.col("lines").alias("total_transactions"),
        F.col("total_lenses_sold").cast("long"),
        round_to("net", 0).alias("total_net_revenue"),
        round_to("gross", 0).alias("total_gross_revenue"),
        round_to(_asp(F.col("net"), F.col("total_lenses_sold")), 4).alias("avg_net_price_per_lens"),
        pct("disc").alias("avg_discount_pct"),
        round_to("margin", 0).alias("total_gross_margin"),
        pct("mpct").alias("avg_margin_pct"),
        round_to("rebate", 0).alias("total_rebate_payout"),
        as_double(exact_pct("redeemed", "lines")).alias("rebate_redemption_pct"))


def monthly_price_realization(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("year", "month", "month_name").agg(
        F.sum("net_revenue").alias("net"), F.sum("gross_revenue").alias("gross"),
        F.sum("total_lenses").alias("volume"))
    return g.select(
        "year", "month", "month_name",
        round_to(ratio("net", "volume"), 4).alias("avg_net_price"),
        round_to(ratio("gross", "volume"), 4).alias("avg_list_price"),
        as_double(exact_pct(F.col("gross") - F.col("net"), "gross")).alias("realized_discount_pct"),
        F.col("volume").cast("long"),
        round_to("net", 0).alias("net_revenue"))


# Price position -------------------------------------------------------------

def _line_means(*keys: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("txn_count"),
            F.sum("total_lenses").alias("total_lenses"),
            F.sum("net_revenue").alias("net"),
            mean("list_price_per_lens").alias("avg_list"),
            mean("net_price_per_lens").alias("avg_net"),
            mean("discount_pct").alias("disc"),
            mean("margin_pct").alias("mpct")]


def family_price_position(fact: DataFrame, rivals: DataFrame, band: str = "0.03") -> DataFrame:
    """Family and segment pricing against the rounded rival benchmark.

    Family and segment are the fact's own product attributes, copied from the
    SKU master when the fact was built.
    """
    g = fact.groupBy("family", *SEGMENT).agg(*_line_means())
    b = segment_benchmark(rivals, 4).select(*SEGMENT, "benchmark")
    j = g.join(b, SEGMENT, "left")
    return j.select(
        "family", *SEGMENT, "txn_count", F.col("total_lenses").cast("long"),
        round_to("net", 0).alias("net_revenue"),
        round_to("avg_list", 4).alias("avg_list_price"),
        round_to("avg_net", 4).alias("avg_net_price"),
        pct("disc").alias("avg_discount_pct"),
        pct("mpct").alias("avg_margin_pct"),
        as_double("benchmark").alias("avg_competitor_price"),
        price_position("avg_net", "benchmark", band).alias("price_position"))


def pricing_recommendations(fact: DataFrame, rivals: DataFrame, uplift: str = "0.02") -> DataFrame:
    """Per-product gap to the rounded benchmark, uplift value and recommendation."""
    g = fact.groupBy("product_name", "family", *SEGMENT).agg(
        F.sum("net_price_per_lens").alias("s_net"), F.count("net_price_per_lens").alias("n_net"),
        F.sum("margin_pct").alias("s_m"), F.count("margin_pct").alias("n_m"),
        F.sum("total_lenses").alias("volume"), F.sum("net_revenue").alias("net"))
    b = segment_benchmark(rivals, 4).select(*SEGMENT, "benchmark")
    per_product = g.join(b, SEGMENT, "left").groupBy("product_name", "family").agg(
        F.sum("s_net").alias("s_net"), F.sum("n_net").alias("n_net"), F.sum("s_m").alias("s_m"), F.sum("n_m").alias("n_m"),
        ratio(F.sum("s_net"), F.sum("n_net")).alias("avg_net"),
        ratio(F.sum("s_m"), F.sum("n_m")).alias("avg_margin"),
        F.sum("volume").alias("volume"), F.sum("net").alias("net"),
        F.max("benchmark").alias("benchmark"))
    at_benchmark = F.col("benchmark").cast("decimal(12,4)") * F.col("n_net").cast("decimal(14,0)")
    return per_product.select(
        "product_name", "family",
        round_quotient("s_net", "n_net", 4).alias("current_avg_net"),
        as_double("benchmark").alias("avg_competitor_price"),
        round_quotient(at_benchmark - F.col("s_net"), at_benchmark, 1, times=100).alias("gap_to_competitor_pct"),
        round_quotient("s_m", "n_m", 1, times=100).alias("current_margin_pct"),
        F.col("volume").cast("long").alias("annual_volume"),
        round_to(F.col("net") * dec(uplift), 0).alias("est_revenue_from_2pct_increase"),
        recommendation("avg_net", "avg_margin", "benchmark").alias("recommendation"))


# Channel --------------------------------------------------------------------

def latest_contract(contracts: DataFrame) -> DataFrame:
    """Each distributor's contract with the latest end_date (ties: greatest contract_id)."""
    pick = F.max(F.struct("end_date", "contract_id", "status", "contracted_discount", "start_date"))
    return contracts.groupBy("distributor_id").agg(pick.alias("c")).select(
        "distributor_id", F.col("c.contract_id").alias("contract_id"), F.col("c.status").alias("status"),
        F.col("c.end_date").alias("end_date"), F.col("c.start_date").alias("start_date"),
        F.col("c.contracted_discount").alias("contracted_discount"))


def distributor_contract_scorecard(fact: DataFrame, partners: DataFrame, contracts: DataFrame) -> DataFrame:
    g = fact.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("net_revenue").alias("net"),
        F.sum("total_lenses").alias("lenses"), mean("discount_pct").alias("disc"),
        mean("net_price_per_lens").alias("avg_net"), mean("margin_pct").alias("mpct"))
    total_net = F.sum("net").over(all_rows()).cast(DecimalType(20, 2))
    portfolio_asp = ratio(total_net, F.sum("lenses").over(all_rows()).cast(DecimalType(18, 0)))
    g = g.select("*", exact_pct("net", total_net).alias("share"), portfolio_asp.alias("p_asp"))
    p = (partners.select("distributor_id", "distributor_name", "tier",
                                          F.col("sales_region").alias("region")))
    c = latest_contract(contracts)
    j = g.join(p, "distributor_id", "left").join(c, "distributor_id", "left")
    return j.select(
        "distributor_id", "distributor_name", "tier", "region", "txn_count",
        round_to("net", 0).alias("net_revenue"),
        as_double("share").alias("revenue_share_pct"),
        pct("disc").alias("avg_discount_pct"),
        round_to("avg_net", 4).alias("avg_net_price"),
        index_to("avg_net", "p_asp").alias("net_price_index"),
        index_to(ratio("net", "lenses"), "p_asp").alias("price_index"),
        pct("mpct").alias("avg_margin_pct"),
        F.col("status").alias("contract_status"),
        F.col("end_date").alias("contract_end_date"),
        pct("contracted_discount").alias("contracted_discount_pct"))


def concentration_hhi(fact: DataFrame, by: str = "distributor_name") -> DataFrame:
    """HHI over revenue shares rounded to 2 places; level from the unrounded sum."""
    g = fact.groupBy(by).agg(F.sum("net_revenue").alias("net"))
    shares = g.select(exact_pct("net", F.sum("net").over(all_rows()), 2).alias("share"))
    t = shares.agg(F.sum(F.col("share") * F.col("share")).alias("hhi"), F.max("share").alias("top"))
    return t.select(round_to("hhi", 0).alias("hhi_index"),
                    concentration_level(F.coalesce(F.col("hhi"), dec("0"))).alias("concentration_level"),
                    as_double("top").alias("largest_share_pct"))


# Promotions -------------------------------------------------------------------

def promotion_roi(fact: DataFrame, programs: DataFrame) -> DataFrame:
    """Return on rebate spend over lines carrying a campaign's rebate id."""
    per_id = fact.where(F.col("rebate_promo_id").isNotNull()).groupBy("rebate_promo_id").agg(
        F.count(F.lit(1)).alias("txns"), count_if(F.col("rebate_amount") > 0).alias("redeemed"),
        F.sum("net_revenue").alias("net"), F.sum("rebate_amount").alias("cost"),
        F.sum("gross_margin").alias("margin"))
    p = (programs.select(F.col("promo_id").alias("rebate_promo_id"), "promo_name", "promo_type",
                                          "reward_amount"))
    g = per_id.join(p, "rebate_promo_id").groupBy("promo_name", "promo_type", "reward_amount").agg(
        F.sum("txns").alias("txns"), F.sum("redeemed").alias("redeemed"), F.sum("net").alias("net"),
        F.sum("cost").alias("cost"), F.sum("margin").alias("margin"))
    return g.select(
        "promo_name", "promo_type", as_double("reward_amount").alias("reward_per_redemption"),
        F.col("txns").cast("long").alias("total_txns"), F.col("redeemed").cast("long").alias("redeemed_txns"),
        as_double(exact_pct("redeemed", "txns")).alias("redemption_rate_pct"),
        round_to("net", 0).alias("total_net_revenue"),
        round_to("cost", 0).alias("total_rebate_cost"),
        round_quotient("net", "cost", 1).alias("revenue_to_rebate_ratio"),
        round_to("margin", 0).alias("gross_margin_after_cogs"),
        round_quotient(F.col("margin") - F.col("cost"), "cost", 1).alias("net_promo_roi"))


# Discount depth ---------------------------------------------------------------

DISCOUNT_BANDS = [("< 10%", "0.10"), ("10-13%", "0.13"), ("13-15%", "0.15"), ("15-18%", "0.18")]
TOP_BAND = "18%+"


def discount_band(d: Column) -> tuple[Column, Column]:
    """(label, order) of a discount; NULL falls into the top band."""
    label, order = None, None
    for i, (name, upper) in enumerate(DISCOUNT_BANDS, start=1):
        cond = d < dec(upper)
        label = F.when(cond, name) if label is None else label.when(cond, name)
        order = F.when(cond, i) if order is None else order.when(cond, i)
    return label.otherwise(TOP_BAND), order.otherwise(len(DISCOUNT_BANDS) + 1).cast("int")


def discount_bands(fact: DataFrame) -> DataFrame:
    label, order = discount_band(F.col("discount_pct"))
    g = fact.groupBy(label.alias("discount_band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("net_revenue").alias("net"), mean("margin_pct").alias("mpct"))
    return g.select("discount_band", "band_order", "txn_count",
                    as_double(exact_pct("txn_count", F.sum("txn_count").over(all_rows()))).alias("pct_of_total"),
                    round_to("net", 0).alias("net_revenue"), pct("mpct").alias("avg_margin_pct"))


# Growth ------------------------------------------------------------------------

def quarter_index(year: Column, quarter: Column) -> Column:
    return year * 4 + quarter - 1


def previous_period(value: str, index: str, *keys: str) -> Column:
    """The same key's value in the period immediately before (NULL across a gap)."""
    w = Window.partitionBy(*keys).orderBy(F.col(index)).rangeBetween(-1, -1)
    return F.first(value).over(w)


def family_qoq_growth(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("family", "year", "quarter").agg(
        F.sum("net_revenue").alias("net"), F.sum("total_lenses").alias("volume"))
    g = g.select("family", "year", "quarter", quarter_index(F.col("year"), F.col("quarter")).alias("qi"),
                 F.round("net", 0).alias("revenue"), round_quotient("net", "volume", 4).cast("decimal(18,4)").alias("asp"), "volume")
    g = g.select("*", previous_period("revenue", "qi", "family").alias("prev_revenue"),
                 previous_period("asp", "qi", "family").alias("prev_asp"),
                 previous_period("volume", "qi", "family").alias("prev_volume"),
                 F.min("qi").over(all_rows()).alias("first_qi"))
    return g.where(F.col("qi") > F.col("first_qi")).select(
        "family", "year", F.col("quarter").alias("current_quarter"),
        as_double("revenue").alias("curr_revenue"), as_double("prev_revenue").alias("prev_revenue"),
        rounded_change("revenue", "prev_revenue").alias("revenue_growth_pct"),
        as_double("asp").alias("curr_asp"), as_double("prev_asp").alias("prev_asp"),
        rounded_change("asp", "prev_asp").alias("asp_change_pct"),
        F.col("volume").cast("long").alias("curr_volume"),
        rounded_change("volume", "prev_volume").alias("volume_growth_pct"))


def family_deep_dive(fact: DataFrame, family: str = "Halcyon") -> DataFrame:
    g = fact.where(F.col("family") == family).groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("total_lenses").alias("lenses_sold"),
        mean("net_price_per_lens").alias("avg_net"), mean("discount_pct").alias("disc"),
        mean("margin_pct").alias("mpct"), count_if(F.col("rebate_amount") > 0).alias("rebate_redemptions"),
        F.sum("rebate_amount").alias("cost"), F.sum("net_revenue").alias("net"))
    return g.select("year", "month", "month_name", "txn_count", F.col("lenses_sold").cast("long"),
                    round_to("avg_net", 4).alias("avg_net_price"), pct("disc").alias("avg_discount_pct"),
                    pct("mpct").alias("avg_margin_pct"), F.col("rebate_redemptions").cast("long"),
                    round_to("cost", 0).alias("total_rebate_cost"), round_to("net", 0).alias("net_revenue"))


# SQL statement of each result above, for checking on a second engine ----------------

COMPETITOR_BENCHMARK_SQL = with_star("""SELECT lens_type, replacement, count(est_wholesale_price) AS listings,
       CAST(round(CAST(avg(est_wholesale_price) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_competitor_price
FROM rival_prices GROUP BY lens_type, replacement""")

QUARTERLY_KPIS_SQL = with_star("""SELECT year, quarter, count(DISTINCT transaction_id) AS total_transactions,
       CAST(sum(total_lenses) AS BIGINT) AS total_lenses_sold,
       CAST(round(sum(net_revenue), 0) AS DOUBLE) AS total_net_revenue,
       CAST(round(sum(gross_revenue), 0) AS DOUBLE) AS total_gross_revenue,
       CAST(round(CAST(sum(net_revenue) / sum(total_lenses) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_net_price_per_lens,
       CAST(round(CAST(avg(discount_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_discount_pct,
       CAST(round(sum(gross_margin), 0) AS DOUBLE) AS total_gross_margin,
       CAST(round(CAST(avg(margin_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_margin_pct,
       CAST(round(sum(rebate_amount), 0) AS DOUBLE) AS total_rebate_payout,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE rebate_amount > 0) / count(*) AS DECIMAL(38,10)), 1) AS DOUBLE) AS rebate_redemption_pct
FROM fact GROUP BY year, quarter""")

FAMILY_PRICE_POSITION_SQL = with_star(""", """ + BENCHMARK_CTE + """
SELECT g.family, g.lens_type, g.replacement, txn_count, total_lenses, net_revenue, avg_list_price, avg_net_price,
       avg_discount_pct, avg_margin_pct, CAST(b.benchmark AS DOUBLE) AS avg_competitor_price,
       CASE WHEN avg_net_exact < 0.97 * b.benchmark THEN 'Below Market'
            WHEN avg_net_exact > 1.03 * b.benchmark THEN 'Above Market' ELSE 'At Market' END AS price_position
FROM (SELECT family, lens_type, replacement, count(*) AS txn_count, CAST(sum(total_lenses) AS BIGINT) AS total_lenses,
             CAST(round(sum(net_revenue), 0) AS DOUBLE) AS net_revenue,
             CAST(round(CAST(avg(list_price_per_lens) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_list_price, CAST(round(CAST(avg(net_price_per_lens) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_net_price,
             avg(net_price_per_lens) AS avg_net_exact,
             CAST(round(CAST(avg(discount_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_discount_pct, CAST(round(CAST(avg(margin_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_margin_pct
      FROM fact GROUP BY family, lens_type, replacement) g
LEFT JOIN bench b ON g.lens_type = b.lens_type AND g.replacement = b.replacement""")

MONTHLY_PRICE_REALIZATION_SQL = with_star("""SELECT year, month, month_name,
       CAST(round(CAST(sum(net_revenue) / sum(total_lenses) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_net_price,
       CAST(round(CAST(sum(gross_revenue) / sum(total_lenses) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_list_price,
       CAST(round(CAST((1 - sum(net_revenue) / nullif(sum(gross_revenue), 0)) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS realized_discount_pct,
       CAST(sum(total_lenses) AS BIGINT) AS volume, CAST(round(sum(net_revenue), 0) AS DOUBLE) AS net_revenue
FROM fact GROUP BY year, month, month_name""")

DISTRIBUTOR_CONTRACT_SCORECARD_SQL = with_star(""", """ + LATEST_CONTRACT_CTE + """,
agg AS (SELECT distributor_id, count(*) AS txn_count, sum(net_revenue) AS net, sum(total_lenses) AS lenses,
               avg(discount_pct) AS disc, avg(net_price_per_lens) AS avg_net, avg(margin_pct) AS mpct
        FROM fact GROUP BY distributor_id),
tot AS (SELECT sum(net) AS all_net, sum(net) / sum(lenses) AS p_asp FROM agg)
SELECT a.distributor_id, p.distributor_name, p.tier, p.sales_region AS region, a.txn_count,
       CAST(round(a.net, 0) AS DOUBLE) AS net_revenue, CAST(round(CAST(100 * a.net / t.all_net AS DECIMAL(38,10)), 1) AS DOUBLE) AS revenue_share_pct,
       CAST(round(CAST(a.disc * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_discount_pct, CAST(round(CAST(a.avg_net AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_net_price,
       CAST(round(CAST(100 * a.avg_net / t.p_asp AS DECIMAL(38,10)), 0) AS DOUBLE) AS net_price_index,
       CAST(round(CAST(100 * (a.net / a.lenses) / t.p_asp AS DECIMAL(38,10)), 0) AS DOUBLE) AS price_index,
       CAST(round(CAST(a.mpct * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_margin_pct, c.status AS contract_status, c.end_date AS contract_end_date,
       CAST(round(c.contracted_discount * 100, 1) AS DOUBLE) AS contracted_discount_pct
FROM agg a CROSS JOIN tot t
LEFT JOIN channel_partners p ON p.distributor_id = a.distributor_id
LEFT JOIN latest_contract c ON c.distributor_id = a.distributor_id""")

PROMOTION_ROI_SQL = with_star("""SELECT r.promo_name, r.promo_type, CAST(r.reward_amount AS DOUBLE) AS reward_per_redemption,
       count(*) AS total_txns, count(*) FILTER (WHERE f.rebate_amount > 0) AS redeemed_txns,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE f.rebate_amount > 0) / count(*) AS DECIMAL(38,10)), 1) AS DOUBLE) AS redemption_rate_pct,
       CAST(round(sum(f.net_revenue), 0) AS DOUBLE) AS total_net_revenue,
       CAST(round(sum(f.rebate_amount), 0) AS DOUBLE) AS total_rebate_cost,
       CAST(round(CAST(sum(f.net_revenue) / nullif(sum(f.rebate_amount), 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS revenue_to_rebate_ratio,
       CAST(round(sum(f.gross_margin), 0) AS DOUBLE) AS gross_margin_after_cogs,
       CAST(round(CAST((sum(f.gross_margin) - sum(f.rebate_amount)) / nullif(sum(f.rebate_amount), 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS net_promo_roi
FROM fact f JOIN rebate_programs r ON f.rebate_promo_id = r.promo_id
GROUP BY r.promo_name, r.promo_type, r.reward_amount""")

DISCOUNT_BANDS_SQL = with_star("""SELECT discount_band, band_order, count(*) AS txn_count,
       CAST(round(CAST(100.0 * count(*) / sum(count(*)) OVER () AS DECIMAL(38,10)), 1) AS DOUBLE) AS pct_of_total,
       CAST(round(sum(net_revenue), 0) AS DOUBLE) AS net_revenue, CAST(round(CAST(avg(margin_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_margin_pct
FROM (SELECT *, CASE WHEN discount_pct < 0.10 THEN '< 10%' WHEN discount_pct < 0.13 THEN '10-13%'
                     WHEN discount_pct < 0.15 THEN '13-15%' WHEN discount_pct < 0.18 THEN '15-18%' ELSE '18%+' END AS discount_band,
                CAST(CASE WHEN discount_pct < 0.10 THEN 1 WHEN discount_pct < 0.13 THEN 2 WHEN discount_pct < 0.15 THEN 3
                          WHEN discount_pct < 0.18 THEN 4 ELSE 5 END AS INTEGER) AS band_order FROM fact)
GROUP BY discount_band, band_order""")

FAMILY_QOQ_GROWTH_SQL = with_star(""", fq AS (
    SELECT family, year, quarter, year * 4 + quarter - 1 AS qi, round(sum(net_revenue), 0) AS revenue,
           CAST(round(CAST(sum(net_revenue) / sum(total_lenses) AS DECIMAL(38,10)), 4) AS DOUBLE) AS asp, sum(total_lenses) AS volume
    FROM fact GROUP BY family, year, quarter)
SELECT c.family, c.year, c.quarter AS current_quarter, CAST(c.revenue AS DOUBLE) AS curr_revenue,
       CAST(p.revenue AS DOUBLE) AS prev_revenue,
       CAST(round(CAST(100 * (c.revenue - p.revenue) / nullif(p.revenue, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS revenue_growth_pct,
       CAST(c.asp AS DOUBLE) AS curr_asp, CAST(p.asp AS DOUBLE) AS prev_asp,
       CAST(round(CAST(100 * (c.asp - p.asp) / nullif(p.asp, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS asp_change_pct,
       CAST(c.volume AS BIGINT) AS curr_volume,
       CAST(round(CAST(100.0 * (c.volume - p.volume) / nullif(p.volume, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS volume_growth_pct
FROM fq c LEFT JOIN fq p ON p.family = c.family AND p.qi = c.qi - 1
WHERE c.qi > (SELECT min(qi) FROM fq)""")

CONCENTRATION_HHI_SQL = with_star(""", shares AS (
    SELECT CAST(round(CAST(100 * sum(net_revenue) / (SELECT sum(net_revenue) FROM fact) AS DECIMAL(38,10)), 2) AS DOUBLE) AS share
    FROM fact GROUP BY distributor_name)
SELECT CAST(round(sum(share * share), 0) AS DOUBLE) AS hhi_index,
       CASE WHEN coalesce(sum(share * share), 0) > 2500 THEN 'HIGHLY CONCENTRATED'
            WHEN coalesce(sum(share * share), 0) > 1500 THEN 'MODERATELY CONCENTRATED' ELSE 'COMPETITIVE' END AS concentration_level,
       CAST(max(share) AS DOUBLE) AS largest_share_pct
FROM shares""")

FAMILY_DEEP_DIVE_SQL = with_star("""SELECT year, month, month_name, count(*) AS txn_count, CAST(sum(total_lenses) AS BIGINT) AS lenses_sold,
       CAST(round(CAST(avg(net_price_per_lens) AS DECIMAL(38,10)), 4) AS DOUBLE) AS avg_net_price, CAST(round(CAST(avg(discount_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_discount_pct,
       CAST(round(CAST(avg(margin_pct) * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_margin_pct, count(*) FILTER (WHERE rebate_amount > 0) AS rebate_redemptions,
       CAST(round(sum(rebate_amount), 0) AS DOUBLE) AS total_rebate_cost, CAST(round(sum(net_revenue), 0) AS DOUBLE) AS net_revenue
FROM fact WHERE family = 'Halcyon' GROUP BY year, month, month_name""")

PRICING_RECOMMENDATIONS_SQL = with_star(""", """ + BENCHMARK_CTE + """,
pp AS (SELECT f.product_name, f.family, avg(f.net_price_per_lens) AS avg_net, avg(f.margin_pct) AS avg_margin,
              sum(f.total_lenses) AS volume, sum(f.net_revenue) AS net, max(b.benchmark) AS benchmark
       FROM fact f LEFT JOIN bench b ON f.lens_type = b.lens_type AND f.replacement = b.replacement
       GROUP BY f.product_name, f.family)
SELECT product_name, family, CAST(round(CAST(avg_net AS DECIMAL(38,10)), 4) AS DOUBLE) AS current_avg_net, CAST(benchmark AS DOUBLE) AS avg_competitor_price,
       CAST(round(CAST(100 * (benchmark - avg_net) / nullif(benchmark, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS gap_to_competitor_pct,
       CAST(round(CAST(avg_margin * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS current_margin_pct, CAST(volume AS BIGINT) AS annual_volume,
       CAST(round(net * 0.02, 0) AS DOUBLE) AS est_revenue_from_2pct_increase,
       CASE WHEN avg_net < 0.95 * benchmark AND avg_margin > 0.55 THEN 'PRICE_INCREASE'
            WHEN avg_net > 1.05 * benchmark THEN 'ABOVE_MARKET'
            WHEN avg_margin < 0.45 THEN 'MARGIN_PRESSURE' ELSE 'HOLD' END AS recommendation
FROM pp""")
