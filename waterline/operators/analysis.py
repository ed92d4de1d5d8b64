"""Unrounded analysis reports over the fact.

Values stay exact decimals until the final cast to DOUBLE; rates are
fractions; means skip NULLs and a division by zero gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.numeric import as_double, dec, fraction, hundred, mean, ratio
from waterline.functions.rules import concentration_level, price_position, recommendation
from waterline.operators.reports import all_rows, SEGMENT, segment_benchmark
from waterline.operators.star_sql import (DISTRIBUTOR_SCORECARD_CTES, FAMILY_ANALYSIS_CTES,
                                         PRICE_OPPORTUNITIES_CTES, PROMOTION_SUMMARY_CTES, with_star)


def quarterly_summary(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_lenses").alias("total_lenses"),
        F.sum("net_revenue").alias("net"), F.sum("gross_margin").alias("margin"),
        mean("discount_pct").alias("disc"), mean("margin_pct").alias("mpct"),
        F.sum("rebate_amount").alias("rebate"))
    return g.select("year", "quarter", "transactions", F.col("total_lenses").cast("long"),
                    as_double("net").alias("net_revenue"), as_double("margin").alias("gross_margin"),
                    as_double("disc").alias("avg_discount"), as_double("mpct").alias("avg_margin"),
                    as_double("rebate").alias("rebate_spend"),
                    fraction("net", "total_lenses").alias("asp"),
                    fraction(F.col("rebate") * hundred(), "net").alias("rebate_pct_rev"))


def monthly_trend(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("year", "month").agg(
        F.sum("net_revenue").alias("net"), F.sum("total_lenses").alias("volume"),
        mean("discount_pct").alias("disc"), mean("margin_pct").alias("mpct"),
        F.sum("rebate_amount").alias("rebate"))
    return monthly_trend_from_sums(g)


def monthly_trend_from_sums(g: DataFrame) -> DataFrame:
    """Final projection of the monthly trend from (year, month, net, volume, disc, mpct, rebate)."""
    return g.select("year", "month", as_double("net").alias("net_revenue"), F.col("volume").cast("long"),
                    as_double("disc").alias("avg_discount"), as_double("mpct").alias("avg_margin"),
                    as_double("rebate").alias("rebate_spend"), fraction("net", "volume").alias("asp"))


def family_analysis_exact(fact: DataFrame, rivals: DataFrame) -> DataFrame:
    """Family and segment pricing with the unrounded benchmark, as exact decimals."""
    g = fact.groupBy("family", *SEGMENT).agg(
        F.sum("net_revenue").alias("net"), F.sum("total_lenses").alias("volume"),
        mean("list_price_per_lens").alias("avg_list"), mean("net_price_per_lens").alias("avg_net"),
        mean("discount_pct").alias("disc"), mean("margin_pct").alias("mpct"))
    b = segment_benchmark(rivals, None).select(*SEGMENT, "benchmark")
    return g.join(b, SEGMENT, "left").withColumn(
        "price_position", price_position("avg_net", "benchmark", "0.03", neutral="At Market / No Comp"))


def family_analysis(fact: DataFrame, rivals: DataFrame) -> DataFrame:
    j = family_analysis_exact(fact, rivals)
    return j.select("family", *SEGMENT, as_double("net").alias("net_revenue"), F.col("volume").cast("long"),
                    as_double("avg_list").alias("avg_list"), as_double("avg_net").alias("avg_net"),
                    as_double("disc").alias("avg_discount"), as_double("mpct").alias("avg_margin"),
                    as_double("benchmark").alias("competitor_avg"), "price_position")


def distributor_scorecard_exact(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("distributor_name", "distributor_tier").agg(
        F.sum("net_revenue").alias("net"), F.sum("total_lenses").alias("volume"),
        mean("discount_pct").alias("disc"), mean("margin_pct").alias("mpct"),
        F.count(F.lit(1)).alias("txn_count"))
    total_net, total_volume = F.sum("net").over(all_rows()), F.sum("volume").over(all_rows())
    asp = fraction("net", "volume")
    return g.select("*", fraction(F.col("net") * hundred(), total_net).alias("share"), asp.alias("asp"),
                    F.round(fraction(asp * 100, fraction(total_net, total_volume)), 0).alias("index"))


def distributor_scorecard(fact: DataFrame) -> DataFrame:
    g = distributor_scorecard_exact(fact)
    return g.select("distributor_name", "distributor_tier", as_double("net").alias("net_revenue"),
                    F.col("volume").cast("long"), as_double("disc").alias("avg_discount"),
                    as_double("mpct").alias("avg_margin"), "txn_count",
                    as_double("share").alias("revenue_share"), as_double("asp").alias("asp"),
                    as_double("index").alias("price_index"))


def concentration_summary(scorecard: DataFrame) -> DataFrame:
    """HHI from the scorecard's unrounded revenue shares."""
    t = scorecard.agg(F.coalesce(F.sum(F.col("revenue_share") * F.col("revenue_share")), F.lit(0.0)).alias("hhi"),
                      F.max("revenue_share").alias("top_share"))
    return t.select(as_double("hhi").alias("hhi"), concentration_level("hhi").alias("level"), "top_share")


def promotion_summary_exact(fact: DataFrame, programs: DataFrame) -> DataFrame:
    per_id = fact.where(F.col("rebate_amount") > 0).groupBy("rebate_promo_id").agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("net_revenue").alias("net"),
        F.sum("rebate_amount").alias("cost"), F.sum("gross_margin").alias("margin"))
    p = programs.select(F.col("promo_id").alias("rebate_promo_id"), "promo_name", "promo_type")
    g = per_id.join(p, "rebate_promo_id").groupBy("promo_name", "promo_type").agg(
        F.sum("redemptions").alias("redemptions"), F.sum("net").alias("net"), F.sum("cost").alias("cost"),
        F.sum("margin").alias("margin"))
    return g.select("*", fraction("net", "cost").alias("revenue_roi"),
                    fraction(F.col("margin") - F.col("cost"), "cost").alias("net_roi"))


def promotion_summary(fact: DataFrame, programs: DataFrame) -> DataFrame:
    g = promotion_summary_exact(fact, programs)
    return g.select("promo_name", "promo_type", F.col("redemptions").cast("long"),
                    as_double("net").alias("net_revenue"), as_double("cost").alias("rebate_cost"),
                    as_double("margin").alias("gross_margin"), as_double("revenue_roi").alias("revenue_roi"),
                    as_double("net_roi").alias("net_roi"))


def price_opportunities_exact(fact: DataFrame, skus: DataFrame, rivals: DataFrame,
                              uplift: str = "0.02") -> DataFrame:
    known = fact.join(skus.select("product_id"), "product_id", "left_semi")
    g = known.groupBy("product_name", "family", *SEGMENT).agg(
        mean("net_price_per_lens").alias("avg_net"), mean("margin_pct").alias("avg_margin"),
        F.sum("total_lenses").alias("volume"), F.sum("net_revenue").alias("net"))
    b = segment_benchmark(rivals, None).select(*SEGMENT, "benchmark")
    j = g.join(b, SEGMENT, "left")
    return j.select("*", ratio((F.col("benchmark") - F.col("avg_net")) * hundred(), "benchmark").alias("gap"),
                    (F.col("net") * dec(uplift)).alias("uplift"))


def price_opportunities(fact: DataFrame, skus: DataFrame, rivals: DataFrame) -> DataFrame:
    j = price_opportunities_exact(fact, skus, rivals)
    return j.select("product_name", "family", *SEGMENT, as_double("avg_net").alias("avg_net"),
                    as_double("avg_margin").alias("avg_margin"), F.col("volume").cast("long"),
                    as_double("net").alias("net_revenue"), as_double("benchmark").alias("competitor_avg"),
                    F.round("gap", 1).cast("double").alias("gap_pct"),
                    F.round("uplift", 0).cast("double").alias("est_2pct_increase"))


def top_recommendations(opportunities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest uplift value, labelled by the recommendation rule.

    The limit is the feature here (a top-k report); it plans as a
    TakeOrderedAndProject with a per-partition top-k before the final merge.
    """
    ranked = opportunities.orderBy(F.col("est_2pct_increase").desc_nulls_last(), F.col("product_name").asc(),
                                   F.col("family").asc()).limit(k)
    w = Window.orderBy(F.col("est_2pct_increase").desc_nulls_last(), F.col("product_name").asc(),
                       F.col("family").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_name", "family", "avg_net", "avg_margin",
        "competitor_avg", "gap_pct", "est_2pct_increase",
        recommendation("avg_net", "avg_margin", "competitor_avg").alias("recommendation"))


# SQL statement of each result above, for checking on a second engine ----------------

QUARTERLY_SUMMARY_SQL = with_star("""SELECT year, quarter, count(*) AS transactions, CAST(sum(total_lenses) AS BIGINT) AS total_lenses,
       CAST(sum(net_revenue) AS DOUBLE) AS net_revenue, CAST(sum(gross_margin) AS DOUBLE) AS gross_margin,
       CAST(avg(discount_pct) AS DOUBLE) AS avg_discount, CAST(avg(margin_pct) AS DOUBLE) AS avg_margin,
       CAST(sum(rebate_amount) AS DOUBLE) AS rebate_spend, sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp,
       100 * sum(rebate_amount) / nullif(sum(net_revenue), 0) AS rebate_pct_rev
FROM fact GROUP BY year, quarter""")

FAMILY_ANALYSIS_SQL = with_star(FAMILY_ANALYSIS_CTES + """
SELECT family, lens_type, replacement, net_revenue, volume, avg_list, avg_net, avg_discount, avg_margin, competitor_avg,
       price_position FROM fa""")

DISTRIBUTOR_SCORECARD_SQL = with_star(DISTRIBUTOR_SCORECARD_CTES + """ SELECT * FROM sc""")

CONCENTRATION_SUMMARY_SQL = with_star(DISTRIBUTOR_SCORECARD_CTES + """
SELECT coalesce(sum(revenue_share * revenue_share), 0) AS hhi,
       CASE WHEN coalesce(sum(revenue_share * revenue_share), 0) > 2500 THEN 'HIGHLY CONCENTRATED'
            WHEN coalesce(sum(revenue_share * revenue_share), 0) > 1500 THEN 'MODERATELY CONCENTRATED'
            ELSE 'COMPETITIVE' END AS level,
       max(revenue_share) AS top_share
FROM sc""")

PROMOTION_SUMMARY_SQL = with_star(PROMOTION_SUMMARY_CTES + """ SELECT * FROM ps""")

PRICE_OPPORTUNITIES_SQL = with_star(PRICE_OPPORTUNITIES_CTES + """
SELECT product_name, family, lens_type, replacement, avg_net, avg_margin, volume, net_revenue, competitor_avg, gap_pct,
       est_2pct_increase FROM po""")

TOP_RECOMMENDATIONS_SQL = with_star(PRICE_OPPORTUNITIES_CTES + """
SELECT CAST(row_number() OVER (ORDER BY est_2pct_increase DESC NULLS LAST, product_name, family) AS INTEGER) AS rank,
       product_name, family, avg_net, avg_margin, competitor_avg, gap_pct, est_2pct_increase,
       CASE WHEN avg_net < 0.95 * competitor_avg AND avg_margin > 0.55 THEN 'PRICE_INCREASE'
            WHEN avg_net > 1.05 * competitor_avg THEN 'ABOVE_MARKET'
            WHEN avg_margin < 0.45 THEN 'MARGIN_PRESSURE' ELSE 'HOLD' END AS recommendation
FROM po ORDER BY rank LIMIT 10""")

MONTHLY_TREND_SQL = with_star("""SELECT year, month, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue, CAST(sum(total_lenses) AS BIGINT) AS volume,
       CAST(avg(discount_pct) AS DOUBLE) AS avg_discount, CAST(avg(margin_pct) AS DOUBLE) AS avg_margin,
       CAST(sum(rebate_amount) AS DOUBLE) AS rebate_spend, sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp
FROM fact GROUP BY year, month""")
