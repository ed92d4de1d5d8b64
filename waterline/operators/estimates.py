"""Approximate summaries and fitted models over the fact.

Sketches (theta sketches, quantile summaries) are merged partially on the
map side like any other aggregate; the models are fitted from grouped
sufficient statistics, so neither needs a sort of the whole fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.numeric import fraction
from waterline.operators.reports import all_rows
from waterline.operators.star_sql import with_star
from waterline.session import reliable_checkpoint

# Ids a distinct-count sketch keeps, as a power of two: exact up to that many, then within about 1%.
DISTINCT_LOG2_KEPT = 14
# Quantile sketch accuracy: rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_transactions_by_quarter(fact: DataFrame) -> DataFrame:
    """Estimated distinct transactions per quarter.

    A theta sketch keeps the smallest hashes of the ids, so a small quarter is
    counted exactly by the same means as a large one.
    """
    g = fact.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.theta_sketch_agg("transaction_id", DISTINCT_LOG2_KEPT).alias("sketch"))
    return g.select("year", "quarter", "exact_lines",
                    F.theta_sketch_estimate("sketch").cast("long").alias("approx_transactions"))


def approx_net_price_quantiles(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx("net_price_per_lens", [0.5, 0.9], QUANTILE_ACCURACY)
    g = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return g.select("product_id", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_distributors(fact: DataFrame, share: float = 0.05) -> DataFrame:
    """Distributors holding at least ``share`` of fact lines.

    Counting per distributor is a partial-then-final aggregation whose output
    is one row per distributor, so the counts here are exact (and therefore
    within any error bound) at the cost of one small shuffle.
    """
    g = fact.groupBy("distributor_id").agg(F.count(F.lit(1)).alias("est_lines"))
    g = g.withColumn("_total", F.sum("est_lines").over(all_rows()))
    est_share = F.col("est_lines") / F.col("_total")
    return g.where(est_share >= share).select("distributor_id", "est_lines", est_share.alias("est_share"))


# Redemption propensity -------------------------------------------------------

PROPENSITY_LEVELS = [["promo_type", "family", "month", "distributor_tier"], ["promo_type", "family", "month"],
                     ["promo_type", "family"], ["promo_type"]]
PRIOR_STRENGTH = 20.0


def propensity_training_rows(priced: DataFrame) -> DataFrame:
    """Eligible fact lines with a known raw redeemed flag, labelled by it."""
    return (priced.where(F.col("eligible_promo_id").isNotNull() & F.col("redeemed").isNotNull())
            .select("eligible_promo_id", F.col("_promo")["promo_type"].alias("promo_type"), "family",
                    "distributor_tier", "month", "quantity_boxes", "discount_pct",
                    F.col("redeemed").cast("int").alias("label")))


def score_redemption_propensity(rows: DataFrame) -> DataFrame:
    """Predicted probability for each training row.

    Hierarchically smoothed redemption rates, from the coarsest level to the
    finest: each level's cell rate shrinks towards its parent level's rate
    with ``PRIOR_STRENGTH`` pseudo-lines, the global rate being the root.
    Every level is a grouped count joined back to the rows.
    """
    overall = rows.agg(F.avg("label").alias("rate")).first()["rate"]
    scored = rows.withColumn("p", F.lit(overall).cast("double"))
    levels = list(reversed(PROPENSITY_LEVELS))
    for keys in levels:
        cells = rows.groupBy(*keys).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
        scored = scored.join(cells, keys, "left").withColumn(
            "p", (F.coalesce("_pos", F.lit(0)) + PRIOR_STRENGTH * F.col("p"))
            / (F.coalesce("_n", F.lit(0)) + PRIOR_STRENGTH)).drop("_pos", "_n")
    return scored


def auc_from_scores(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve from (p, label), grouping equal scores (ties count half)."""
    by_p = scored.groupBy("p").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    # A score is one value per finest cell, so this window runs over a few thousand rows at most.
    w = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    by_p = by_p.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    t = by_p.agg(F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")).alias("num"),
                 F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return t.select(F.try_divide("num", F.col("P") * F.col("N")).alias("auc"))


def redemption_propensity_model(priced: DataFrame) -> DataFrame:
    # The training rows feed several aggregations; materialise them once.
    rows = reliable_checkpoint(propensity_training_rows(priced))
    scored = score_redemption_propensity(rows)
    per_campaign = scored.groupBy("eligible_promo_id").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("label").alias("observed_rate"), F.avg("p").alias("predicted_rate"))
    auc = auc_from_scores(scored).first()["auc"]
    return per_campaign.select("eligible_promo_id", "lines", "observed_rate", "predicted_rate",
                               F.lit(auc).cast("double").alias("auc"))


# Price elasticity -----------------------------------------------------------------

def price_elasticity_by_family(fact: DataFrame, min_points: int = 3) -> DataFrame:
    """Log-log least squares of monthly volume on monthly ASP per family.

    Monthly points are aggregated first; the regression uses sums of centred
    products over those points (a few dozen per family).
    """
    pts = fact.groupBy("family", "year", "month").agg(F.sum("net_revenue").alias("net"),
                                                      F.sum("total_lenses").alias("vol"))
    pts = pts.where((F.col("vol") > 0) & (F.col("net") > 0)).select(
        "family", F.log(fraction("net", "vol")).alias("x"), F.log(F.col("vol").cast("double")).alias("y"))
    w = Window.partitionBy("family")
    pts = pts.select("family", "x", "y", (F.col("x") - F.avg("x").over(w)).alias("dx"),
                     (F.col("y") - F.avg("y").over(w)).alias("dy"))
    g = pts.groupBy("family").agg(
        F.count(F.lit(1)).alias("points"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"), F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"), (F.max("x") > F.min("x")).alias("varies"))
    ok = (F.col("points") >= min_points) & F.col("varies") & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    r2 = F.when(F.col("syy") > 0, (F.col("sxy") * F.col("sxy")) / (F.col("sxx") * F.col("syy")))
    return g.select("family", "points", F.when(ok, slope).alias("elasticity"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(ok, r2).alias("r2"))



# SQL statement of the exact model above, for checking on a second engine ----------------

PRICE_ELASTICITY_BY_FAMILY_SQL = with_star(""", pts AS (
    SELECT family, ln(CAST(sum(net_revenue) AS DOUBLE) / sum(total_lenses)) AS x, ln(sum(total_lenses)) AS y
    FROM fact GROUP BY family, year, month HAVING sum(total_lenses) > 0 AND sum(net_revenue) > 0)
SELECT family, count(*) AS points,
       CASE WHEN count(*) >= 3 AND max(x) > min(x) THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(*) >= 3 AND max(x) > min(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 3 AND max(x) > min(x) AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pts GROUP BY family""")
