"""Computed findings: redemption, price change, scenarios, campaign actions,
contract renewals and distributor risk.

All of them aggregate the fact first and join small lookups afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waterline.functions.numeric import as_double, dec, fraction, hundred, ratio
from waterline.operators.reports import all_rows, count_if, latest_contract, previous_period, quarter_index
from waterline.session import reliable_checkpoint
from waterline.operators.star_sql import (ELIGIBLE_RATE_CTES, LATEST_CONTRACT_CTE,
                                         PRICE_OPPORTUNITIES_CTES, PROMOTION_SUMMARY_CTES, with_star)


def eligible_redemption_rate(fact: DataFrame, programs: DataFrame) -> DataFrame:
    """True redemption rate per campaign over the lines it was first eligible for.

    A line's rebate id is either NULL or its eligible campaign, so one
    aggregation by eligible campaign counts both eligible and redeemed lines.
    """
    g = fact.where(F.col("eligible_promo_id").isNotNull()).groupBy("eligible_promo_id").agg(
        F.count(F.lit(1)).alias("eligible_lines"),
        count_if(F.col("rebate_promo_id").isNotNull()).alias("redeemed_lines"))
    p = programs.select("promo_id", "promo_name", "promo_type")
    j = p.join(g, p["promo_id"] == g["eligible_promo_id"], "left").select(
        "promo_id", "promo_name", "promo_type",
        F.coalesce("eligible_lines", F.lit(0)).cast("long").alias("eligible_lines"),
        F.coalesce("redeemed_lines", F.lit(0)).cast("long").alias("redeemed_lines"))
    rate = fraction("redeemed_lines", "eligible_lines")
    j = j.withColumn("_rate", rate)
    rank = F.rank().over(Window.orderBy(F.col("_rate").desc_nulls_last()))
    return j.select("promo_id", "promo_name", "promo_type", "eligible_lines", "redeemed_lines",
                    as_double("_rate").alias("redemption_rate"),
                    F.when(F.col("_rate").isNotNull(), rank).cast("int").alias("rate_rank"))


def half_year_price_change(fact: DataFrame, by: str = "family") -> DataFrame:
    h1 = F.col("month") <= 6
    g = fact.groupBy(by, "year").agg(
        F.sum(F.when(h1, F.col("total_lenses"))).alias("h1_volume"),
        F.sum(F.when(~h1, F.col("total_lenses"))).alias("h2_volume"),
        F.sum(F.when(h1, F.col("net_revenue"))).alias("h1_net"),
        F.sum(F.when(~h1, F.col("net_revenue"))).alias("h2_net"))
    h1_asp, h2_asp = fraction("h1_net", "h1_volume"), fraction("h2_net", "h2_volume")
    g = g.select(by, "year", h1_asp.alias("h1_asp"), h2_asp.alias("h2_asp"), "h1_volume", "h2_volume")

    def change(curr: str, prev: str) -> Column:
        return F.when(F.col(curr) != 0, fraction((F.col(curr) - F.col(prev)) * 100, prev))

    return g.select(by, "year", "h1_asp", "h2_asp", change("h2_asp", "h1_asp").alias("asp_change_pct"),
                    F.col("h1_volume").cast("long"), F.col("h2_volume").cast("long"),
                    change("h2_volume", "h1_volume").alias("volume_change_pct"))


def price_increase_scenarios(opportunities_exact: DataFrame, rates: tuple[str, ...] = ("0.02", "0.03", "0.05")
                             ) -> DataFrame:
    """Extra revenue and remaining benchmark gap per product and price-rise rate."""
    rate_array = F.array(*[dec(r).cast(DecimalType(9, 4)) for r in rates])
    x = opportunities_exact.select("product_name", "family", "lens_type", "replacement", "avg_net", "net",
                                   "benchmark", F.explode(rate_array).alias("rate"))
    # The unrounded mean carries more digits than a decimal product can keep, so the
    # scenario price is computed in double precision.
    new_net = F.col("avg_net").cast("double") * (F.col("rate").cast("double") + 1.0)
    return x.select("product_name", "family", "lens_type", "replacement", as_double("rate").alias("rate"),
                    as_double(F.col("net") * F.col("rate")).alias("extra_revenue"),
                    as_double(new_net).alias("new_avg_net"),
                    fraction((F.col("benchmark").cast("double") - new_net) * 100, "benchmark").alias("remaining_gap_pct"))


def promotion_actions(fact: DataFrame, summary_exact: DataFrame, programs: DataFrame,
                      reward_overrides: dict[str, str] | None = None) -> DataFrame:
    """Keep / restructure / discontinue each campaign by its revenue return, with the saving."""
    overrides = reward_overrides or {}
    redeemed = fact.where(F.col("rebate_amount") > 0).select("rebate_promo_id", "rebate_amount")
    p = programs.select(F.col("promo_id").alias("rebate_promo_id"), "promo_name", "promo_type")
    if overrides:
        new_reward = None
        for name, amount in overrides.items():
            v = dec(amount)
            new_reward = (F.when(F.col("promo_name") == name, v) if new_reward is None
                          else new_reward.when(F.col("promo_name") == name, v))
        redeemed = redeemed.join(p, "rebate_promo_id")
        per_line = F.when(new_reward.isNotNull(), F.col("rebate_amount") - new_reward).otherwise(dec("0"))
        savings = redeemed.groupBy("promo_name", "promo_type").agg(F.sum(per_line).alias("restructure_saving"))
    else:
        savings = None
    roi = F.col("revenue_roi")
    action = F.when(roi < 1, "DISCONTINUE").when(roi < dec("1.5"), "RESTRUCTURE").otherwise("KEEP")
    s = summary_exact.withColumn("action", action)
    if savings is not None:
        s = s.join(savings, ["promo_name", "promo_type"], "left")
    else:
        s = s.withColumn("restructure_saving", F.lit(None).cast(DecimalType(18, 2)))
    saving = (F.when(F.col("action") == "DISCONTINUE", F.col("cost"))
              .when(F.col("action") == "RESTRUCTURE", F.coalesce("restructure_saving", dec("0")))
              .otherwise(dec("0")))
    return s.select("promo_name", "promo_type", as_double("revenue_roi").alias("revenue_roi"),
                    as_double("cost").alias("rebate_cost"), "action", as_double(saving).alias("saving"))


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def contract_renewals(contracts: DataFrame, as_of: str = "2026-12-31", horizon_days: int = 120) -> DataFrame:
    asof = _date(as_of)
    days_left = F.datediff(F.col("end_date"), asof)
    real = (F.when(F.col("end_date") < asof, "Expired")
            .when(F.col("start_date") > asof, "Future")
            .when(F.col("status") == "Renewal Pending", "Renewal Pending")
            .otherwise("Active"))
    month = F.element_at(F.array(*[F.lit(m) for m in
                                   ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov",
                                    "Dec"]]), F.month("end_date"))
    return contracts.select("contract_id", "distributor_id", "end_date", "status", real.alias("real_status"),
                            days_left.cast("int").alias("days_left"),
                            F.concat_ws(" ", month, F.year("end_date").cast("string")).alias("renewal_month"),
                            ((days_left >= 0) & (days_left <= horizon_days)).alias("due_soon"))


def distributor_growth_risk(fact: DataFrame, partners: DataFrame, contracts: DataFrame,
                            year: int | None = None, share_limit: str = "30") -> DataFrame:
    by_year = fact.groupBy("distributor_id", "year").agg(F.sum("net_revenue").alias("net"))
    if year is None:
        target = F.max("year").over(all_rows())
    else:
        target = F.lit(year)
    by_year = by_year.withColumn("_target", target)
    g = by_year.where((F.col("year") == F.col("_target")) | (F.col("year") == F.col("_target") - 1)).groupBy(
        "distributor_id").agg(
        F.coalesce(F.sum(F.when(F.col("year") == F.col("_target") - 1, F.col("net"))), dec("0")).alias("prev"),
        F.coalesce(F.sum(F.when(F.col("year") == F.col("_target"), F.col("net"))), dec("0")).alias("curr"))
    g = g.select("*", fraction(F.col("curr") * hundred(), F.sum("curr").over(all_rows())).alias("share"),
                 fraction((F.col("curr") - F.col("prev")) * hundred(), "prev").alias("growth"))
    p = partners.select("distributor_id", "distributor_name")
    c = latest_contract(contracts).select("distributor_id", F.col("status").alias("contract_status"))
    j = g.join(p, "distributor_id", "left").join(c, "distributor_id", "left")
    flag = (F.when(F.coalesce(F.col("share") > float(share_limit), F.lit(False)), "Concentration")
            .when(F.coalesce(F.col("growth") < 0, F.lit(False)), "Declining")
            .when(F.coalesce(F.col("contract_status") == "Renewal Pending", F.lit(False)), "Renewal")
            .otherwise("Stable"))
    return j.select("distributor_id", "distributor_name", as_double("prev").alias("revenue_prev"),
                    as_double("curr").alias("revenue_curr"), F.col("growth").alias("growth_pct"),
                    F.col("share").alias("share_pct"), "contract_status", flag.alias("flag"))


def growth_rebate(fact: DataFrame, threshold: str = "1.10", rate: str = "0.01") -> DataFrame:
    g = fact.groupBy("distributor_id", "year", "quarter").agg(F.sum("net_revenue").alias("revenue"))
    g = g.withColumn("qi", quarter_index(F.col("year"), F.col("quarter")))
    g = g.withColumn("prev", previous_period("revenue", "qi", "distributor_id"))
    excess = F.col("revenue") - dec(threshold) * F.col("prev")
    rebate = F.when(F.col("prev").isNull(), dec("0")).when(excess > 0, dec(rate) * excess).otherwise(dec("0"))
    return g.select("distributor_id", "year", "quarter", as_double("revenue").alias("revenue"),
                    as_double("prev").alias("prev_revenue"), F.round(rebate, 2).cast("double").alias("growth_rebate"))


# Contracts ------------------------------------------------------------------------

def contracts_in_force(lines: DataFrame, contracts: DataFrame, date_col: str) -> DataFrame:
    """Attach the contract in force on ``date_col`` to each row (by distributor_id).

    A distributor's contracts are grouped into one sorted array (latest start,
    then greatest id first); each row picks
    the first whose [start_date, end_date] holds its date.  No range join.
    """
    item = F.struct("start_date", "contract_id", "end_date", "contracted_discount")
    per_dst = contracts.groupBy(F.col("distributor_id").alias("_c_dst")).agg(
        F.sort_array(F.collect_list(item), asc=False).alias("_contracts"))
    j = lines.join(per_dst, lines["distributor_id"] == F.col("_c_dst"), "left")
    d = F.col(date_col)
    hit = F.get(F.filter("_contracts", lambda x: (x["start_date"] <= d) & (d <= x["end_date"])), 0)
    return j.withColumn("_contract", hit).drop("_c_dst", "_contracts")


def active_contract_asof(partners: DataFrame, contracts: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    asof = _date(as_of)
    rows = partners.select("distributor_id").withColumn("_asof", asof)
    j = contracts_in_force(rows, contracts, "_asof")
    c = F.col("_contract")
    return j.select("distributor_id", c["contract_id"].alias("contract_id"), c["start_date"].alias("start_date"),
                    c["end_date"].alias("end_date"), c["contracted_discount"].alias("contracted_discount"))


def contract_discount_compliance(fact: DataFrame, contracts: DataFrame) -> DataFrame:
    j = contracts_in_force(fact.select("distributor_id", "year", "transaction_date", "discount_pct"), contracts,
                           "transaction_date")
    covered = F.col("_contract").isNotNull()
    cd = F.col("_contract")["contracted_discount"]
    g = j.groupBy("distributor_id", "year").agg(
        count_if(covered).alias("covered_lines"), count_if(~covered).alias("uncovered_lines"),
        ratio(F.sum(F.when(covered, F.col("discount_pct"))), count_if(covered)).alias("avg_discount"),
        ratio(F.sum(F.when(covered, cd)), count_if(covered)).alias("avg_contracted"),
        count_if(covered & (F.col("discount_pct") > cd)).alias("over_lines"))
    return g.select("distributor_id", "year", "covered_lines", "uncovered_lines",
                    as_double("avg_discount").alias("avg_discount"), as_double("avg_contracted").alias("avg_contracted"),
                    "over_lines", fraction("over_lines", "covered_lines").alias("over_share"))


def contract_chain_history(contracts: DataFrame) -> DataFrame:
    """Link consecutive contracts of a distributor into renewal chains.

    B follows A when B starts the day after A ends (same distributor); if
    several could follow, the smallest contract_id does.  A contract that ends
    before it starts is a chain of its own.  Chains are found by
    pointer jumping: each round doubles the distance every contract knows to
    its chain head, so any chain length takes log2(length) rounds of small
    joins, each round checkpointed.
    """
    c = contracts.select("contract_id", "distributor_id", "start_date", "end_date")
    lasting = c.where("end_date >= start_date")
    a, b = lasting.alias("a"), lasting.alias("b")
    cand = a.join(b, (F.col("a.distributor_id") == F.col("b.distributor_id"))
                  & (F.col("b.start_date") == F.date_add(F.col("a.end_date"), 1)))
    # Each contract keeps at most one successor, and each successor at most one predecessor.
    nxt = cand.groupBy(F.col("a.contract_id").alias("contract_id")).agg(
        F.min(F.col("b.contract_id")).alias("next_id"))
    prv = nxt.groupBy(F.col("next_id").alias("contract_id")).agg(F.min("contract_id").alias("prev_id"))
    nodes = c.join(prv, "contract_id", "left")
    # Pointer jumping towards the head: (contract, ancestor, hops).
    state = nodes.select("contract_id", F.coalesce("prev_id", "contract_id").alias("anc"),
                         F.when(F.col("prev_id").isNull(), 0).otherwise(1).alias("hops"),
                         F.col("prev_id").isNull().alias("done"))
    state = reliable_checkpoint(state)
    while state.where(~F.col("done")).limit(1).count() > 0:
        s2 = state.select(F.col("contract_id").alias("anc"), F.col("anc").alias("anc2"),
                          F.col("hops").alias("hops2"), F.col("done").alias("done2"))
        state = reliable_checkpoint(
            state.join(s2, "anc", "left").select(
                "contract_id",
                F.when(F.col("done"), F.col("anc")).otherwise(F.col("anc2")).alias("anc"),
                F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("hops2")).alias("hops"),
                (F.col("done") | F.col("done2")).alias("done")))
    heads = state.select("contract_id", F.col("anc").alias("chain_id"), (F.col("hops") + 1).alias("position"))
    chains = heads.join(c, "contract_id").groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("chain_length"), F.min("start_date").alias("chain_start"),
        F.max("end_date").alias("chain_end"))
    return heads.join(c.select("contract_id", "distributor_id"), "contract_id").join(chains, "chain_id").select(
        "contract_id", "distributor_id", "chain_id", F.col("position").cast("int"),
        F.col("chain_length").cast("int"), "chain_start", "chain_end")


# SQL statement of each result above, for checking on a second engine ----------------

ELIGIBLE_REDEMPTION_RATE_SQL = with_star(ELIGIBLE_RATE_CTES + """
SELECT promo_id, promo_name, promo_type, eligible_lines, redeemed_lines,
       redeemed_lines / nullif(eligible_lines, 0) AS redemption_rate,
       CASE WHEN eligible_lines > 0 THEN CAST(rank() OVER (ORDER BY (redeemed_lines / nullif(eligible_lines, 0)) DESC NULLS LAST) AS INTEGER) END AS rate_rank
FROM er""")

HALF_YEAR_PRICE_CHANGE_SQL = with_star(""", hy AS (
    SELECT family, year,
           sum(CASE WHEN month <= 6 THEN net_revenue END) AS h1_net, sum(CASE WHEN month > 6 THEN net_revenue END) AS h2_net,
           sum(CASE WHEN month <= 6 THEN total_lenses END) AS h1_volume, sum(CASE WHEN month > 6 THEN total_lenses END) AS h2_volume
    FROM fact GROUP BY family, year),
hy2 AS (SELECT *, CAST(h1_net AS DOUBLE) / nullif(h1_volume, 0) AS h1_asp, CAST(h2_net AS DOUBLE) / nullif(h2_volume, 0) AS h2_asp FROM hy)
SELECT family, year, h1_asp, h2_asp, 100 * (h2_asp - h1_asp) / nullif(h1_asp, 0) AS asp_change_pct,
       CAST(h1_volume AS BIGINT) AS h1_volume, CAST(h2_volume AS BIGINT) AS h2_volume,
       100.0 * (h2_volume - h1_volume) / nullif(h1_volume, 0) AS volume_change_pct
FROM hy2""")

PRICE_INCREASE_SCENARIOS_SQL = with_star(PRICE_OPPORTUNITIES_CTES + """
SELECT product_name, family, lens_type, replacement, rate, net_revenue * rate AS extra_revenue, avg_net * (1 + rate) AS new_avg_net,
       100 * (competitor_avg - avg_net * (1 + rate)) / nullif(competitor_avg, 0) AS remaining_gap_pct
FROM po CROSS JOIN (VALUES (0.02), (0.03), (0.05)) AS r(rate)""")

PROMOTION_ACTIONS_SQL = with_star(PROMOTION_SUMMARY_CTES + """
SELECT promo_name, promo_type, revenue_roi, rebate_cost,
       CASE WHEN revenue_roi < 1 THEN 'DISCONTINUE' WHEN revenue_roi < 1.5 THEN 'RESTRUCTURE' ELSE 'KEEP' END AS action,
       CASE WHEN revenue_roi < 1 THEN rebate_cost ELSE 0.0 END AS saving
FROM ps""")

CONTRACT_RENEWALS_SQL = with_star("""SELECT contract_id, distributor_id, end_date, status,
       CASE WHEN end_date < DATE '2026-12-31' THEN 'Expired' WHEN start_date > DATE '2026-12-31' THEN 'Future'
            WHEN status = 'Renewal Pending' THEN 'Renewal Pending' ELSE 'Active' END AS real_status,
       CAST(date_diff('day', DATE '2026-12-31', end_date) AS INTEGER) AS days_left,
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month(end_date)] || ' ' || year(end_date) AS renewal_month,
       date_diff('day', DATE '2026-12-31', end_date) BETWEEN 0 AND 120 AS due_soon
FROM partner_contracts""")

DISTRIBUTOR_GROWTH_RISK_SQL = with_star(""", """ + LATEST_CONTRACT_CTE + """,
ty AS (SELECT max(year) AS y FROM fact),
dg AS (SELECT distributor_id, coalesce(sum(net_revenue) FILTER (WHERE year = (SELECT y FROM ty) - 1), 0) AS prev,
              coalesce(sum(net_revenue) FILTER (WHERE year = (SELECT y FROM ty)), 0) AS curr
       FROM fact WHERE year IN ((SELECT y FROM ty), (SELECT y FROM ty) - 1) GROUP BY distributor_id),
dg2 AS (SELECT *, 100 * CAST(curr AS DOUBLE) / (SELECT sum(curr) FROM dg) AS share,
               100 * CAST(curr - prev AS DOUBLE) / nullif(prev, 0) AS growth FROM dg)
SELECT d.distributor_id, p.distributor_name, CAST(prev AS DOUBLE) AS revenue_prev, CAST(curr AS DOUBLE) AS revenue_curr,
       growth AS growth_pct, share AS share_pct, c.status AS contract_status,
       CASE WHEN share > 30 THEN 'Concentration' WHEN growth < 0 THEN 'Declining'
            WHEN c.status = 'Renewal Pending' THEN 'Renewal' ELSE 'Stable' END AS flag
FROM dg2 d LEFT JOIN channel_partners p ON p.distributor_id = d.distributor_id
LEFT JOIN latest_contract c ON c.distributor_id = d.distributor_id""")

GROWTH_REBATE_SQL = with_star(""", gq AS (SELECT distributor_id, year, quarter, year * 4 + quarter - 1 AS qi, sum(net_revenue) AS revenue
              FROM fact GROUP BY distributor_id, year, quarter)
SELECT c.distributor_id, c.year, c.quarter, CAST(c.revenue AS DOUBLE) AS revenue, CAST(p.revenue AS DOUBLE) AS prev_revenue,
       CAST(round(CASE WHEN p.revenue IS NULL THEN 0 WHEN c.revenue - 1.10 * p.revenue > 0
                       THEN 0.01 * (c.revenue - 1.10 * p.revenue) ELSE 0 END, 2) AS DOUBLE) AS growth_rebate
FROM gq c LEFT JOIN gq p ON p.distributor_id = c.distributor_id AND p.qi = c.qi - 1""")

ACTIVE_CONTRACT_ASOF_SQL = with_star(""", ac AS (
    SELECT p.distributor_id, c.contract_id, c.start_date, c.end_date, c.contracted_discount,
           row_number() OVER (PARTITION BY p.distributor_id ORDER BY c.start_date DESC NULLS LAST, c.contract_id DESC NULLS LAST) AS rn
    FROM channel_partners p LEFT JOIN partner_contracts c
      ON c.distributor_id = p.distributor_id AND DATE '2026-06-30' BETWEEN c.start_date AND c.end_date)
SELECT distributor_id, contract_id, start_date, end_date, contracted_discount FROM ac WHERE rn = 1""")

CONTRACT_DISCOUNT_COMPLIANCE_SQL = with_star(""", lc AS (
    SELECT f.transaction_id, f.distributor_id, f.year, f.discount_pct, c.contracted_discount, c.contract_id,
           row_number() OVER (PARTITION BY f.transaction_id ORDER BY c.start_date DESC NULLS LAST, c.contract_id DESC NULLS LAST) AS rn
    FROM fact f LEFT JOIN partner_contracts c
      ON c.distributor_id = f.distributor_id AND f.transaction_date BETWEEN c.start_date AND c.end_date)
SELECT distributor_id, year, count(contract_id) AS covered_lines, count(*) - count(contract_id) AS uncovered_lines,
       CAST(avg(CASE WHEN contract_id IS NOT NULL THEN discount_pct END) AS DOUBLE) AS avg_discount,
       CAST(avg(contracted_discount) AS DOUBLE) AS avg_contracted,
       count(*) FILTER (WHERE contract_id IS NOT NULL AND discount_pct > contracted_discount) AS over_lines,
       (count(*) FILTER (WHERE contract_id IS NOT NULL AND discount_pct > contracted_discount)) / nullif(count(contract_id), 0) AS over_share
FROM lc WHERE rn = 1 GROUP BY distributor_id, year""")


CONTRACT_CHAIN_HISTORY_SQL = """
WITH RECURSIVE c AS (SELECT contract_id, distributor_id, start_date, end_date FROM partner_contracts),
nxt AS (SELECT a.contract_id, min(b.contract_id) AS next_id
        FROM c a JOIN c b ON a.distributor_id = b.distributor_id AND b.start_date = a.end_date + 1
        GROUP BY a.contract_id),
links AS (SELECT next_id AS contract_id, min(contract_id) AS prev_id FROM nxt GROUP BY next_id),
walk AS (
    SELECT contract_id, contract_id AS chain_id, 1 AS position FROM c
    WHERE contract_id NOT IN (SELECT contract_id FROM links)
    UNION ALL
    SELECT l.contract_id, w.chain_id, w.position + 1 FROM walk w JOIN links l ON l.prev_id = w.contract_id),
chains AS (SELECT w.chain_id, count(*) AS chain_length, min(c.start_date) AS chain_start, max(c.end_date) AS chain_end
           FROM walk w JOIN c ON c.contract_id = w.contract_id GROUP BY w.chain_id)
SELECT w.contract_id, c.distributor_id, w.chain_id, CAST(w.position AS INTEGER) AS position,
       CAST(ch.chain_length AS INTEGER) AS chain_length, ch.chain_start, ch.chain_end
FROM walk w JOIN c ON c.contract_id = w.contract_id JOIN chains ch ON ch.chain_id = w.chain_id"""
