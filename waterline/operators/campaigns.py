"""What rebate campaigns really bring: lines lost to other campaigns, and added revenue.

The fact is aggregated per family and day first; campaigns are matched to those
few rows, not to lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.functions.numeric import as_double, fraction
from waterline.operators.fact import program_families, typed_programs
from waterline.schemas import MONEY
from waterline.operators.star_sql import with_star


def campaign_overlap_shadowing(fact: DataFrame, programs: DataFrame) -> DataFrame:
    """Per campaign: the lines it covers, those it wins, and those campaigns before it in priority take.

    ``main_rival`` is the campaign that takes most of the lost lines (ties: smallest id).
    """
    sold = fact.where(F.col("eligible_promo_id").isNotNull()).groupBy(
        "family", "transaction_date", "eligible_promo_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net"))
    listed = program_families(programs).select("promo_id", "family").distinct().join(
        programs.select("promo_id", "start_date", "end_date"), "promo_id")
    covered = sold.join(listed, "family").where(F.col("transaction_date").between(F.col("start_date"), F.col("end_date")))
    per_winner = covered.groupBy("promo_id", "eligible_promo_id").agg(
        F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    lost = F.col("eligible_promo_id") != F.col("promo_id")
    totals = per_winner.groupBy("promo_id").agg(
        F.sum("lines").alias("covered"), F.sum(F.when(~lost, F.col("lines"))).alias("won"),
        F.sum(F.when(lost, F.col("net"))).alias("lost_net"),
        F.min(F.when(lost, F.struct((-F.col("lines")).alias("less"), "eligible_promo_id"))).alias("rival"))
    none = F.lit(0).cast("long")
    j = programs.select("promo_id", "promo_name").join(totals, "promo_id", "left").select(
        "promo_id", "promo_name", F.coalesce("covered", none).alias("covered_lines"),
        F.coalesce("won", none).alias("won_lines"), "lost_net", "rival")
    lost_lines = F.col("covered_lines") - F.col("won_lines")
    return j.select("promo_id", "promo_name", "covered_lines", "won_lines", lost_lines.alias("lost_lines"),
                    fraction(lost_lines, "covered_lines").alias("lost_share"),
                    F.coalesce(as_double("lost_net"), F.lit(0.0)).alias("lost_revenue"),
                    F.col("rival.eligible_promo_id").alias("main_rival"),
                    F.coalesce(-F.col("rival.less"), none).alias("main_rival_lines"))


def campaign_incremental_revenue(fact: DataFrame, programs: DataFrame, baseline_days: int = 90) -> DataFrame:
    """Revenue each campaign added to what its families would have sold anyway.

    The expectation is the families' revenue in the ``baseline_days`` before the
    campaign, grown as all other families grew.  Campaigns that overlap each show
    the whole effect.
    """
    sold = fact.groupBy("family", "transaction_date", "rebate_promo_id").agg(
        F.sum("net_revenue").alias("net"), F.sum("rebate_amount").alias("rebate"))
    before = F.date_sub("start_date", baseline_days)
    last_day = F.greatest(F.col("end_date"), F.date_sub("start_date", 1))
    days = typed_programs(programs).select("promo_id", "eligible_families", "start_date",
                                           F.explode(F.sequence(before, last_day)).alias("transaction_date"))
    own = F.array_contains("eligible_families", F.col("family"))
    during = F.col("transaction_date") >= F.col("start_date")

    def total(value: str, condition):
        return F.sum(F.when(condition, F.col(value)))

    sums = days.join(sold, "transaction_date").groupBy("promo_id").agg(
        total("net", own & during).alias("revenue"), total("net", own & ~during).alias("base_revenue"),
        total("net", ~own & during).alias("others"), total("net", ~own & ~during).alias("base_others"),
        total("rebate", during & (F.col("rebate_promo_id") == F.col("promo_id"))).alias("rebate_cost"))
    j = programs.select("promo_id", "promo_name").join(sums, "promo_id", "left").fillna(
        0, ["revenue", "base_revenue", "others", "base_others", "rebate_cost"])
    j = j.withColumn("market_growth", fraction("others", "base_others"))
    j = j.withColumn("expected_revenue", as_double("base_revenue") * F.col("market_growth"))
    j = j.withColumn("incremental_revenue", as_double("revenue") - F.col("expected_revenue"))
    return j.select("promo_id", "promo_name", as_double("revenue").alias("revenue"),
                    as_double("base_revenue").alias("base_revenue"), "market_growth", "expected_revenue",
                    "incremental_revenue", as_double("rebate_cost").alias("rebate_cost"),
                    fraction("incremental_revenue", "rebate_cost").alias("incremental_roi"))


def _campaigns_by_family(programs: DataFrame, *first: str) -> DataFrame:
    """(listed_family, campaigns): the campaigns that list a family, each as a struct that starts with ``first``."""
    listed = program_families(programs).select("promo_id", F.col("family").alias("listed_family")).distinct()
    item = F.struct(*first, *[c for c in ("priority", "promo_id", "reward_amount", "start_date", "end_date") if c not in first])
    return listed.join(programs, "promo_id").groupBy("listed_family").agg(F.sort_array(F.collect_list(item)).alias("campaigns"))


def campaign_withdrawal_savings(fact: DataFrame, programs: DataFrame) -> DataFrame:
    """What dropping each campaign alone would save, as its redeemed lines fall to the next campaign that covers them."""
    paid = fact.where(F.col("rebate_promo_id").isNotNull()).groupBy(
        F.col("rebate_promo_id").alias("promo_id"), "family", "transaction_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("rebate_amount").alias("cost"))
    by_family = _campaigns_by_family(programs)
    day = F.col("transaction_date")
    others = F.filter("campaigns", lambda c: (c["promo_id"] != F.col("promo_id")) & day.between(c["start_date"], c["end_date"]))
    moved = paid.join(by_family, paid["family"] == by_family["listed_family"], "left").withColumn("next", F.get(others, 0))
    per_next = moved.groupBy("promo_id", F.col("next.promo_id").alias("successor")).agg(
        F.sum("lines").alias("lines"), F.sum("cost").alias("cost"),
        F.sum(F.col("lines") * F.col("next.reward_amount")).alias("moved_cost"))
    falls = F.col("successor").isNotNull()
    totals = per_next.groupBy("promo_id").agg(
        F.sum("lines").alias("redeemed_lines"), F.sum("cost").alias("rebate_cost"),
        F.sum(F.when(falls, F.col("lines"))).alias("moved_lines"), F.sum("moved_cost").alias("moved_cost"),
        F.min(F.when(falls, F.struct((-F.col("lines")).alias("less"), "successor"))).alias("main"))
    count, money = (lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)), (lambda c: F.coalesce(c, F.lit(0)).cast(MONEY).alias(c))
    j = programs.select("promo_id", "promo_name").join(totals, "promo_id", "left").select(
        "promo_id", "promo_name", count("redeemed_lines"), money("rebate_cost"), count("moved_lines"), money("moved_cost"), "main")
    return j.select(*j.columns[:-1], (F.col("rebate_cost") - F.col("moved_cost")).cast(MONEY).alias("saving"),
                    F.col("main.successor").alias("main_successor"))


def refused_rebate_claims(checked: DataFrame, programs: DataFrame) -> DataFrame:
    """Redeemed current lines (``checked_lines``) that earn no rebate, each with the reason.

    A valid line is refused if no campaign lists its family, or if all that do were over or had not begun; then the one
    that missed the line by the fewest days is named (ties: by priority, then id).
    """
    claims = checked.where("redeemed")
    by_family = _campaigns_by_family(programs)
    day = F.col("transaction_date")

    def missed(c):
        days = F.greatest(F.datediff(c["start_date"], day), F.datediff(day, c["end_date"]))
        return F.struct(days.alias("days"), c["priority"].alias("priority"), c["promo_id"].alias("promo_id"),
                        c["reward_amount"].alias("reward"))

    j = claims.join(by_family, claims["family"] == by_family["listed_family"], "left").withColumn(
        "closest", F.when(F.col("reason").isNull(), F.array_min(F.transform("campaigns", missed))))
    reason = F.coalesce("reason", F.when(F.col("closest").isNull(), "no_campaign").when(F.col("closest.days") > 0, "outside_dates"))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "transaction_id", "transaction_date", "distributor_id", "product_id", "reason",
        F.col("closest.promo_id").alias("closest_promo_id"), F.col("closest.days").alias("days_outside"),
        F.col("closest.reward").cast(MONEY).alias("missed_reward"))


# SQL statement of each result above, for checking on a second engine ----------------

CAMPAIGN_OVERLAP_SHADOWING_SQL = with_star(""", covering AS (
    SELECT r.promo_id, f.transaction_id, f.eligible_promo_id, f.net_revenue
    FROM fact f JOIN family_lists l ON list_contains(l.families, f.family)
    JOIN rebate_programs r ON r.promo_id = l.promo_id AND f.transaction_date BETWEEN r.start_date AND r.end_date),
rivals AS (SELECT promo_id, eligible_promo_id, count(*) AS n FROM covering WHERE eligible_promo_id <> promo_id GROUP BY ALL),
main AS (SELECT * FROM rivals QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY n DESC, eligible_promo_id) = 1)
SELECT r.promo_id, r.promo_name, count(c.transaction_id) AS covered_lines,
       count(*) FILTER (WHERE c.eligible_promo_id = r.promo_id) AS won_lines,
       count(*) FILTER (WHERE c.eligible_promo_id <> r.promo_id) AS lost_lines,
       count(*) FILTER (WHERE c.eligible_promo_id <> r.promo_id) / nullif(count(c.transaction_id), 0) AS lost_share,
       CAST(coalesce(sum(c.net_revenue) FILTER (WHERE c.eligible_promo_id <> r.promo_id), 0) AS DOUBLE) AS lost_revenue,
       any_value(m.eligible_promo_id) AS main_rival, coalesce(any_value(m.n), 0) AS main_rival_lines
FROM rebate_programs r LEFT JOIN covering c ON c.promo_id = r.promo_id LEFT JOIN main m ON m.promo_id = r.promo_id
GROUP BY r.promo_id, r.promo_name""")

CAMPAIGN_INCREMENTAL_REVENUE_SQL = with_star(""", own AS (
    SELECT r.promo_id, r.promo_name, r.start_date, r.end_date, l.families
    FROM rebate_programs r JOIN family_lists l ON l.promo_id = r.promo_id),
s AS (SELECT o.promo_id, o.promo_name,
    coalesce((SELECT sum(net_revenue) FROM fact WHERE list_contains(o.families, family) AND transaction_date BETWEEN o.start_date AND o.end_date), 0)::DOUBLE AS revenue,
    coalesce((SELECT sum(net_revenue) FROM fact WHERE list_contains(o.families, family) AND transaction_date BETWEEN o.start_date - 90 AND o.start_date - 1), 0)::DOUBLE AS base_revenue,
    coalesce((SELECT sum(net_revenue) FROM fact WHERE NOT list_contains(o.families, family) AND transaction_date BETWEEN o.start_date AND o.end_date), 0)::DOUBLE AS others,
    coalesce((SELECT sum(net_revenue) FROM fact WHERE NOT list_contains(o.families, family) AND transaction_date BETWEEN o.start_date - 90 AND o.start_date - 1), 0)::DOUBLE AS base_others,
    coalesce((SELECT sum(rebate_amount) FROM fact WHERE rebate_promo_id = o.promo_id), 0)::DOUBLE AS rebate_cost
    FROM own o)
SELECT promo_id, promo_name, revenue, base_revenue, others / nullif(base_others, 0) AS market_growth,
       base_revenue * (others / nullif(base_others, 0)) AS expected_revenue,
       revenue - base_revenue * (others / nullif(base_others, 0)) AS incremental_revenue, rebate_cost,
       (revenue - base_revenue * (others / nullif(base_others, 0))) / nullif(rebate_cost, 0) AS incremental_roi
FROM s""")

CAMPAIGN_WITHDRAWAL_SAVINGS_SQL = with_star(""", paid AS (SELECT * FROM fact WHERE rebate_promo_id IS NOT NULL),
nexts AS (SELECT f.transaction_id, arg_min(r.promo_id, (r.priority, r.promo_id)) AS successor,
                 arg_min(r.reward_amount, (r.priority, r.promo_id)) AS reward
          FROM paid f JOIN program_families p ON p.family = f.family JOIN rebate_programs r ON r.promo_id = p.promo_id
          WHERE r.promo_id <> f.rebate_promo_id AND f.transaction_date BETWEEN r.start_date AND r.end_date GROUP BY ALL),
moved AS (SELECT f.rebate_promo_id AS promo_id, f.rebate_amount, n.successor, n.reward
          FROM paid f LEFT JOIN nexts n ON n.transaction_id = f.transaction_id),
most AS (SELECT promo_id, arg_min(successor, (-lines, successor)) AS main_successor
         FROM (SELECT promo_id, successor, count(*) AS lines FROM moved WHERE successor IS NOT NULL GROUP BY ALL) GROUP BY promo_id)
SELECT r.promo_id, r.promo_name, count(m.promo_id) AS redeemed_lines, coalesce(sum(m.rebate_amount), 0) AS rebate_cost,
       count(m.successor) AS moved_lines, coalesce(sum(m.reward), 0) AS moved_cost,
       coalesce(sum(m.rebate_amount), 0) - coalesce(sum(m.reward), 0) AS saving, any_value(most.main_successor) AS main_successor
FROM rebate_programs r LEFT JOIN moved m ON m.promo_id = r.promo_id LEFT JOIN most ON most.promo_id = r.promo_id
GROUP BY r.promo_id, r.promo_name""")

REFUSED_REBATE_CLAIMS_SQL = with_star(""", claims AS (SELECT * FROM checked WHERE redeemed),
near AS (SELECT c.transaction_id, min((greatest(r.start_date - c.transaction_date, c.transaction_date - r.end_date), r.priority,
                                       r.promo_id, r.reward_amount)) AS m
         FROM claims c JOIN program_families p ON p.family = c.family JOIN rebate_programs r ON r.promo_id = p.promo_id
         WHERE c.reason IS NULL GROUP BY c.transaction_id)
SELECT c.transaction_id, c.transaction_date, c.distributor_id, c.product_id,
       coalesce(c.reason, CASE WHEN n.m IS NULL THEN 'no_campaign' ELSE 'outside_dates' END) AS reason,
       n.m[3] AS closest_promo_id, n.m[1] AS days_outside, n.m[4] AS missed_reward
FROM claims c LEFT JOIN near n ON n.transaction_id = c.transaction_id WHERE c.reason IS NOT NULL OR n.m IS NULL OR n.m[1] > 0""")
