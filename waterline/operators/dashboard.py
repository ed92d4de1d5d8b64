"""Dashboard tables and the one-document dashboard feed.

Every table here is built from aggregated rows (quarters, months, families,
campaigns, distributors), so the windows and the small keyed joins below
run over at most a few thousand rows whatever the size of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waterline.functions.numeric import (as_double, dec, hundred, mean, pct_change, ratio, round_quotient, round_to,
                                         rounded_change)
from waterline.functions.rules import month_abbreviation
from waterline.operators.analysis import (DISTRIBUTOR_SCORECARD_SQL, distributor_scorecard, distributor_scorecard_exact, family_analysis_exact,
                                          promotion_summary_exact)
from waterline.operators.findings import (CONTRACT_RENEWALS_SQL, ELIGIBLE_REDEMPTION_RATE_SQL, GROWTH_REBATE_SQL,
                                          HALF_YEAR_PRICE_CHANGE_SQL, PROMOTION_ACTIONS_SQL, contract_renewals, eligible_redemption_rate, growth_rebate,
                                          half_year_price_change, promotion_actions)
from waterline.operators.reports import PRICING_RECOMMENDATIONS_SQL, all_rows, pricing_recommendations
from waterline.operators.star_sql import (CAMPAIGN_STATUS_CTES, DISTRIBUTOR_SCORECARD_CTES,
                                         PERIOD_ROWS_CTES, TOP_PRODUCT_MATRIX_CTES, with_star)

FEED_SECTIONS = ["quarterly", "monthly", "products", "promos", "distributors", "insights", "recommendations"]
#: Columns of the fact that the feed is computed from.
FEED_INPUT = ["product_name", "family", "lens_type", "replacement", "distributor_id", "distributor_name", "distributor_tier",
              "total_lenses", "list_price_per_lens", "discount_pct", "net_price_per_lens", "net_revenue", "gross_margin",
              "margin_pct", "rebate_amount", "rebate_promo_id", "month", "quarter", "year", "eligible_promo_id"]


def _target_year(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of ``year``, or of the latest year present when ``year`` is None."""
    target = F.max("year").over(all_rows()) if year is None else F.lit(year)
    return df.withColumn("_target", target).where(F.col("year") == F.col("_target")).drop("_target")


def period_rows(fact: DataFrame, year: int | None = None) -> DataFrame:
    """Quarterly and monthly chart rows of one year, with exact values and the year."""
    q = fact.groupBy("year", "quarter").agg(
        F.sum("net_revenue").alias("net"), F.sum("rebate_amount").alias("rebate"),
        F.sum("total_lenses").alias("lenses"), F.count(F.lit(1)).alias("lines"))
    m = fact.groupBy("year", "month").agg(
        F.sum("net_revenue").alias("net"), F.sum("rebate_amount").alias("rebate"),
        F.sum("total_lenses").alias("lenses"), F.count(F.lit(1)).alias("lines"))
    q = q.select(F.lit("quarterly").alias("section"), "year", F.col("quarter").alias("period"),
                 F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("label"),
                 F.col("net").cast("long").alias("revenue"), F.col("rebate").cast("long").alias("rebate"),
                 F.round(ratio("net", "lenses"), 4).alias("asp_exact"), "lines", "lenses")
    m = m.select(F.lit("monthly").alias("section"), "year", F.col("month").alias("period"),
                 month_abbreviation(F.col("month")).alias("label"),
                 F.lit(None).cast("long").alias("revenue"), F.lit(None).cast("long").alias("rebate"),
                 F.round(ratio("net", "lenses"), 4).alias("asp_exact"), "lines", "lenses")
    return _target_year(q.unionByName(m), year)


def period_series(fact: DataFrame, year: int | None = None) -> DataFrame:
    return period_rows(fact, year).select("section", F.col("period").cast("int"), "label", "revenue", "rebate",
                                          as_double("asp_exact").alias("asp"))


def headline_kpis_from_quarters(quarters: DataFrame) -> DataFrame:
    """Overview tiles from one year's quarterly rows (year, period, label, revenue, rebate, asp_exact,
    lines, lenses)."""
    w = Window.partitionBy("year").orderBy("period").rangeBetween(-1, -1)
    q = quarters.select("*", F.first("revenue").over(w).alias("p_rev"), F.first("rebate").over(w).alias("p_reb"))
    g = q.groupBy("year").agg(
        F.max(F.struct("period", "label", "revenue", "rebate", "asp_exact", "p_rev", "p_reb")).alias("L"),
        F.min_by("asp_exact", "period").alias("f_asp"),
        F.sum("revenue").alias("year_revenue"), F.sum("lines").alias("year_lines"),
        F.sum("lenses").alias("year_lenses"))

    def d(c: Column) -> Column:
        return c.cast(DecimalType(20, 0))

    return g.select(
        F.col("year").cast("int"), F.col("L.label").alias("last_quarter"), F.col("L.revenue").alias("last_revenue"),
        rounded_change(d(F.col("L.revenue")), d(F.col("L.p_rev"))).alias("revenue_change_pct"),
        as_double("L.asp_exact").alias("last_asp"),
        rounded_change("L.asp_exact", "f_asp").alias("asp_change_vs_first_pct"),
        F.col("L.rebate").alias("last_rebate"),
        rounded_change(d(F.col("L.rebate")), d(F.col("L.p_reb")), 0).alias("rebate_change_pct"),
        round_quotient(d(F.col("L.rebate")), d(F.col("L.revenue")), 0, times=100).alias("rebate_share_pct"),
        F.col("year_revenue").cast("long"), F.col("year_lines").cast("long"), F.col("year_lenses").cast("long"))


def headline_kpis(fact: DataFrame, year: int | None = None) -> DataFrame:
    return headline_kpis_from_quarters(period_rows(fact, year).where(F.col("section") == "quarterly"))


def top_product_matrix(fact: DataFrame, rivals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` family-segment rows by revenue for the product tiles (a top-k report)."""
    rows = family_analysis_exact(fact, rivals)
    family_list = fact.groupBy("family").agg(mean("list_price_per_lens").alias("family_avg_list"))
    order = [F.col("net").desc(), F.col("family").asc(), F.col("lens_type").asc(), F.col("replacement").asc()]
    top = rows.orderBy(*order).limit(k)
    top = top.join(family_list, "family", "left")
    name = F.when(F.col("lens_type") == "Sphere", F.col("family")).otherwise(
        F.concat_ws(" ", F.col("family"), F.col("lens_type")))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), name.alias("n"),
        F.col("lens_type").alias("t"), F.col("replacement").alias("rp"),
        round_to("family_avg_list", 2).alias("lp"), round_to("avg_list", 2).alias("alp"),
        round_to("avg_net", 2).alias("np"), round_to(F.col("disc") * hundred(), 1).alias("d"),
        round_to(F.col("mpct") * hundred(), 1).alias("mg"), round_to("benchmark", 2).alias("cp"),
        F.col("net").cast("long").alias("rv"), F.col("price_position").alias("position"),
        F.when(F.col("price_position") == "Below Market", "g").otherwise("p").alias("ps"))


def campaign_status(fact: DataFrame, programs: DataFrame) -> DataFrame:
    s = promotion_summary_exact(fact, programs)
    reward = programs.groupBy("promo_name").agg(
        F.min(F.struct("priority", "promo_id", "reward_amount")).alias("_r"))
    rates = eligible_redemption_rate(fact, programs).groupBy("promo_name").agg(
        F.sum("redeemed_lines").alias("red"), F.sum("eligible_lines").alias("elig"))
    j = s.join(reward, "promo_name", "left").join(rates, "promo_name", "left")
    roi = F.col("revenue_roi")
    rt = F.coalesce((ratio(F.col("red").cast(DecimalType(20, 0)) * hundred(), "elig")).cast("long"), F.lit(0))
    tier = F.when(roi >= 3, "g").when(roi >= dec("1.5"), "a").otherwise("r")
    return j.select(
        F.col("promo_name").alias("n"), F.col("promo_type").alias("t"), F.col("_r.reward_amount").cast("long")
        .alias("rw"), F.col("redemptions").cast("long").alias("rd"), F.col("cost").cast("long").alias("sp"),
        F.col("net").cast("long").alias("ir"), rt.cast("long").alias("rt"), round_to(roi, 1).alias("roi"),
        tier.alias("s"),
        F.when(tier == "g", "High ROI").when(tier == "a", "Moderate").otherwise("Below Target").alias("status"))


def distributor_matrix(fact: DataFrame) -> DataFrame:
    g = distributor_scorecard_exact(fact)
    ix = F.col("index").cast("long")
    band = (F.when(ix.isNull(), F.lit(None)).when(ix < 100, "below 100").when(ix <= 103, "100-103")
            .otherwise("above 103"))
    return g.select(
        F.col("distributor_name").alias("n"), F.col("distributor_tier").alias("ti"), round_to("share", 1).alias("sh"),
        ix.alias("ix"), round_to(F.col("disc") * hundred(), 1).alias("dc"),
        round_to(F.col("mpct") * hundred(), 1).alias("mg"), band.alias("index_band"),
        F.coalesce(F.col("share") == F.max("share").over(all_rows()), F.lit(False)).alias("is_top"))


def promotion_portfolio(status: DataFrame) -> DataFrame:
    t = status.agg(F.coalesce(F.sum("sp"), F.lit(0)).alias("total_spend"),
                   mean(F.col("rt").cast(DecimalType(20, 0))).alias("rate"),
                   F.coalesce(F.sum("ir"), F.lit(0)).alias("promoted_revenue"))
    return t.select(F.col("total_spend").cast("long"), round_to("rate", 1).alias("avg_redemption_rate"),
                    F.col("promoted_revenue").cast("long"),
                    round_to(ratio(F.col("promoted_revenue").cast(DecimalType(20, 0)), "total_spend"), 1)
                    .alias("blended_roi"))


def competitor_comparison(matrix: DataFrame, replacement: str = "Daily") -> DataFrame:
    m = matrix.where((F.col("rp") == replacement) & F.col("cp").isNotNull() & (F.col("cp") != 0))
    gap = F.col("cp").cast(DecimalType(18, 2)) - F.col("np").cast(DecimalType(18, 2))
    return m.select("rank", "n", "np", "cp", round_to(gap, 2).alias("gap"))


# The feed ---------------------------------------------------------------------

def _section(df: DataFrame, order: Column, fields: list[Column], name: str) -> DataFrame:
    """Collapse a small table into one row holding its records as an ordered array."""
    arr = F.sort_array(F.collect_list(F.struct(order.alias("o"), F.struct(*fields).alias("v"))))
    return df.agg(F.transform(arr, lambda x: x["v"]).alias(name))


def merge_single_rows(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row DataFrames with distinct columns into one row, without a join.

    The rows are stacked (a part's missing columns are NULL) and a global
    aggregation keeps each column's one non-null value.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for part in parts for c in part.columns])


def distributor_feed_rows(fact: DataFrame, contracts: DataFrame, year: int | None,
                          share_limit: str = "30") -> DataFrame:
    """Distributor tiles with growth, contract status, renewal month and a risk flag per name and tier."""
    matrix = distributor_matrix(fact)
    by_year = fact.groupBy("distributor_name", "distributor_tier", "year").agg(F.sum("net_revenue").alias("net"))
    target = F.max("year").over(all_rows()) if year is None else F.lit(year)
    by_year = by_year.withColumn("_t", target)
    growth = by_year.groupBy("distributor_name", "distributor_tier").agg(
        F.sum(F.when(F.col("year") == F.col("_t"), F.col("net"))).alias("curr"),
        F.sum(F.when(F.col("year") == F.col("_t") - 1, F.col("net"))).alias("prev"),
        F.max("_t").alias("_t"))
    ids = fact.groupBy("distributor_id", "distributor_name", "distributor_tier").agg(F.count(F.lit(1)).alias("_n"))
    terms = contracts.select("distributor_id", "end_date", "contract_id", "start_date", "status")
    latest = ids.join(terms, "distributor_id").groupBy("distributor_name", "distributor_tier").agg(
        F.max(F.struct("end_date", "contract_id", "start_date", "status")).alias("c"))
    j = (matrix.join(growth, (matrix["n"] == growth["distributor_name"]) & (matrix["ti"] == growth["distributor_tier"]),
                     "left").drop("distributor_name", "distributor_tier")
         .join(latest, (F.col("n") == latest["distributor_name"]) & (F.col("ti") == latest["distributor_tier"]),
               "left"))
    g = pct_change("curr", "prev")
    year_end = F.make_date(F.col("_t"), F.lit(12), F.lit(31))
    ct = (F.when(F.col("c").isNull(), F.lit(None)).when(F.col("c.end_date") < year_end, "Expired")
          .when(F.col("c.start_date") > year_end, "Future")
          .when(F.col("c.status") == "Renewal Pending", "Renewal Pending").otherwise("Active"))
    rk = (F.when(F.coalesce(F.col("sh") > float(share_limit), F.lit(False)), "Concentration")
          .when(F.coalesce(g < 0, F.lit(False)), "Declining")
          .when(ct == "Renewal Pending", "Renewal").otherwise("Stable"))
    rn = F.concat_ws(" ", month_abbreviation(F.month("c.end_date")), F.year("c.end_date").cast("string"))
    gr = F.when(g.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(g >= 0, "+").otherwise(""), F.round(g, 0).cast("long").cast("string"), F.lit("%")))
    return j.select("n", "ti", "sh", "ix", "dc", "mg", gr.alias("gr"), ct.alias("ct"),
                    F.when(F.col("c").isNotNull(), rn).alias("rn"), rk.alias("rk"),
                    F.when(rk.isin("Concentration", "Declining"), "r").when(rk == "Renewal", "a").otherwise("g")
                    .alias("rc"))


# What each finding says of its subject and figure, in the order of the feed, and its tone.
FINDINGS = {
    "PRICE_RISE_HELD": ("good", "%s kept its volume through a price rise of %.1f%%"),
    "LOWEST_REDEMPTION": ("watch", "%s is redeemed on the smallest share of eligible lines: %.3f"),
    "WIDEST_GAP": ("good", "%s is priced furthest below its rivals: %.1f%%"),
    "TOP_SHARE": ("watch", "%s holds the largest revenue share: %.1f%%"),
    "PRICE_INCREASE": ("good", "Raise the price of %s: 2%% bring %,.0f"),
    "RESTRUCTURE": ("watch", "Change the reward of %s: saves %,.0f"),
    "DISCONTINUE": ("bad", "End %s: saves %,.0f"),
    "GROWTH_REBATE": ("good", "Pay %s a growth rebate of %,.2f"),
    "RENEWAL_DUE": ("watch", "Renew contract %s: %.0f days left"),
}


def dashboard_findings(fact: DataFrame, programs: DataFrame, rivals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every insight and recommended action that the reports support, with its subject and figure.

    Superlatives list all that tie; rows without a figure never qualify.
    """
    def greatest(df: DataFrame, value: str, best=F.max) -> DataFrame:
        return df.withColumn("_best", best(value).over(all_rows())).where(F.col(value) == F.col("_best"))

    def found(section: str, finding: str | Column, df: DataFrame, subject: str, value: str) -> DataFrame:
        code = F.lit(finding) if isinstance(finding, str) else finding
        return df.where(F.col(value).isNotNull()).select(
            F.lit(section).alias("section"), code.alias("finding"), F.col(subject).alias("subject"),
            as_double(value).alias("value"))

    halves = greatest(half_year_price_change(fact), "year").where("asp_change_pct > 0 and volume_change_pct >= 0")
    prices = pricing_recommendations(fact, rivals)
    actions = promotion_actions(fact, promotion_summary_exact(fact, programs), programs)
    rebates = growth_rebate(fact).withColumn("_q", F.col("year") * 4 + F.col("quarter"))
    rebates = greatest(rebates, "_q").withColumn("_top", F.max("revenue").over(all_rows()))
    parts = [
        found("insight", "PRICE_RISE_HELD", halves, "family", "asp_change_pct"),
        found("insight", "LOWEST_REDEMPTION", greatest(eligible_redemption_rate(fact, programs), "redemption_rate", F.min),
              "promo_id", "redemption_rate"),
        found("insight", "WIDEST_GAP", greatest(prices, "gap_to_competitor_pct"), "product_name", "gap_to_competitor_pct"),
        found("insight", "TOP_SHARE", greatest(distributor_scorecard(fact), "revenue_share"), "distributor_name",
              "revenue_share"),
        found("recommendation", "PRICE_INCREASE", prices.where("recommendation = 'PRICE_INCREASE'"), "product_name",
              "est_revenue_from_2pct_increase"),
        found("recommendation", F.col("action"), actions.where("action in ('RESTRUCTURE', 'DISCONTINUE')"), "promo_name",
              "saving"),
        found("recommendation", "GROWTH_REBATE", rebates.where("growth_rebate > 0 and revenue < _top"), "distributor_id",
              "growth_rebate"),
        found("recommendation", "RENEWAL_DUE", contract_renewals(contracts).where("due_soon"), "contract_id", "days_left"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def finding_tiles(findings: DataFrame) -> DataFrame:
    """Findings as feed records: code ``i`` or ``a``, tone, title ``t``, sentence ``d``, in feed order ``o``.

    ``bg`` and ``fg`` (``c`` for actions) carry the tone; a page picks its own colours.
    """
    order = tone = text = None
    for n, (code, (mood, sentence)) in enumerate(FINDINGS.items()):
        is_code = F.col("finding") == code
        said = F.format_string(sentence, "subject", "value")
        order = F.when(is_code, n) if order is None else order.when(is_code, n)
        tone = F.when(is_code, mood) if tone is None else tone.when(is_code, mood)
        text = F.when(is_code, said) if text is None else text.when(is_code, said)
    return findings.select(
        "section", F.struct(order, -F.col("value"), "subject").alias("o"), F.col("finding").alias("i"),
        F.col("finding").alias("a"), tone.alias("bg"), tone.alias("fg"), tone.alias("c"), F.col("subject").alias("t"),
        text.alias("d"), F.format_string("%.2f", "value").alias("im"), F.array(text).alias("e"))


def dashboard_feed(fact: DataFrame, programs: DataFrame, rivals: DataFrame, contracts: DataFrame,
                   year: int | None = None) -> DataFrame:
    """One row with the seven ordered feed sections as arrays of records.

    Each section is first reduced to a single row over its aggregated records;
    the seven single rows are then stacked and merged into one.
    """
    periods = period_rows(fact, year)
    q = periods.where(F.col("section") == "quarterly")
    m = periods.where(F.col("section") == "monthly")
    tiles = finding_tiles(dashboard_findings(fact, programs, rivals, contracts))
    sections = [
        _section(q, F.col("period"), [F.col("label").alias("q"), F.col("revenue").alias("r"),
                                      F.col("rebate").alias("rb"), as_double("asp_exact").alias("a"),
                                      F.col("year").cast("int").alias("y"), F.col("lines").alias("n"),
                                      F.col("lenses").cast("long").alias("u")], "quarterly"),
        _section(m, F.col("period"), [F.col("label").alias("m"), as_double("asp_exact").alias("a")], "monthly"),
        _section(top_product_matrix(fact, rivals), F.col("rank"),
                 [F.col(c) for c in ["n", "t", "rp", "lp", "np", "d", "mg", "cp", "rv", "ps"]], "products"),
        _section(campaign_status(fact, programs).withColumn("_o", F.row_number().over(
            Window.orderBy(F.col("roi").desc_nulls_last(), F.col("n"), F.col("t")))), F.col("_o"),
            [F.col(c) for c in ["n", "t", "rw", "rd", "sp", "ir", "rt", "roi", "s"]], "promos"),
        _section(distributor_feed_rows(fact, contracts, year).withColumn("_o", F.row_number().over(
            Window.orderBy(F.col("sh").desc_nulls_last(), F.col("n"), F.col("ti")))), F.col("_o"),
            [F.col(c) for c in ["n", "ti", "sh", "ix", "dc", "mg", "gr", "ct", "rn", "rk", "rc"]], "distributors"),
        _section(tiles.where("section = 'insight'"), F.col("o"),
                 [F.col(c) for c in ["i", "bg", "fg", "t", "d"]], "insights"),
        _section(tiles.where("section = 'recommendation'"), F.col("o"),
                 [F.col(c) for c in ["t", "a", "im", "c", "d", "e"]], "recommendations"),
    ]
    return merge_single_rows(sections).select(*FEED_SECTIONS)


# SQL statement of each result above, for checking on a second engine ----------------

PERIOD_SERIES_SQL = with_star(PERIOD_ROWS_CTES + """
SELECT section, CAST(period AS INTEGER) AS period, label, revenue, rebate, CAST(asp AS DOUBLE) AS asp FROM periods""")

TOP_PRODUCT_MATRIX_SQL = with_star(TOP_PRODUCT_MATRIX_CTES + """ SELECT * FROM tpm""")

CAMPAIGN_STATUS_SQL = with_star(CAMPAIGN_STATUS_CTES + """ SELECT * FROM cs""")

DISTRIBUTOR_MATRIX_SQL = with_star(DISTRIBUTOR_SCORECARD_CTES + """
SELECT distributor_name AS n, distributor_tier AS ti, CAST(round(CAST(revenue_share AS DECIMAL(38,10)), 1) AS DOUBLE) AS sh, CAST(price_index AS BIGINT) AS ix,
       CAST(round(CAST(avg_discount * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS dc, CAST(round(CAST(avg_margin * 100 AS DECIMAL(38,10)), 1) AS DOUBLE) AS mg,
       CASE WHEN price_index < 100 THEN 'below 100' WHEN price_index <= 103 THEN '100-103' ELSE 'above 103' END AS index_band,
       revenue_share = max(revenue_share) OVER () AS is_top
FROM sc""")

HEADLINE_KPIS_SQL = with_star(PERIOD_ROWS_CTES + """,
q AS (SELECT * FROM periods WHERE section = 'quarterly'),
l AS (SELECT * FROM q ORDER BY period DESC LIMIT 1),
p AS (SELECT q.* FROM q, l WHERE q.period = l.period - 1),
f AS (SELECT * FROM q ORDER BY period LIMIT 1)
SELECT CAST((SELECT y FROM target) AS INTEGER) AS year, l.label AS last_quarter, l.revenue AS last_revenue,
       CAST(round(CAST(100 * (l.revenue - p.revenue) / nullif(p.revenue, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS revenue_change_pct,
       CAST(l.asp AS DOUBLE) AS last_asp, CAST(round(CAST(100 * (l.asp - f.asp) / nullif(f.asp, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS asp_change_vs_first_pct,
       l.rebate AS last_rebate, CAST(round(CAST(100 * (l.rebate - p.rebate) / nullif(p.rebate, 0) AS DECIMAL(38,10)), 0) AS DOUBLE) AS rebate_change_pct,
       CAST(round(CAST(100 * l.rebate / nullif(l.revenue, 0) AS DECIMAL(38,10)), 0) AS DOUBLE) AS rebate_share_pct,
       (SELECT CAST(sum(revenue) AS BIGINT) FROM q) AS year_revenue, (SELECT CAST(sum(lines) AS BIGINT) FROM q) AS year_lines,
       (SELECT CAST(sum(lenses) AS BIGINT) FROM q) AS year_lenses
FROM l CROSS JOIN f LEFT JOIN p ON true""")

PROMOTION_PORTFOLIO_SQL = with_star(CAMPAIGN_STATUS_CTES + """
SELECT CAST(coalesce(sum(sp), 0) AS BIGINT) AS total_spend, CAST(round(CAST(avg(rt) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_redemption_rate,
       CAST(coalesce(sum(ir), 0) AS BIGINT) AS promoted_revenue, CAST(round(CAST(sum(ir) / nullif(sum(sp), 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS blended_roi
FROM cs""")

COMPETITOR_COMPARISON_SQL = with_star(TOP_PRODUCT_MATRIX_CTES + """
SELECT rank, n, np, cp, CAST(round(CAST(cp AS DECIMAL(18,2)) - CAST(np AS DECIMAL(18,2)), 2) AS DOUBLE) AS gap
FROM tpm WHERE rp = 'Daily' AND cp IS NOT NULL AND cp <> 0""")

DASHBOARD_FINDINGS_SQL = f"""WITH halves AS ({HALF_YEAR_PRICE_CHANGE_SQL}), rates AS ({ELIGIBLE_REDEMPTION_RATE_SQL}),
prices AS ({PRICING_RECOMMENDATIONS_SQL}), shares AS ({DISTRIBUTOR_SCORECARD_SQL}), actions AS ({PROMOTION_ACTIONS_SQL}),
rebates AS ({GROWTH_REBATE_SQL}), renewals AS ({CONTRACT_RENEWALS_SQL}),
latest AS (SELECT * FROM rebates WHERE 4 * year + quarter = (SELECT max(4 * year + quarter) FROM rebates))
SELECT 'insight' AS section, 'PRICE_RISE_HELD' AS finding, family AS subject, asp_change_pct AS value FROM halves
WHERE year = (SELECT max(year) FROM halves) AND asp_change_pct > 0 AND volume_change_pct >= 0
UNION ALL SELECT 'insight', 'LOWEST_REDEMPTION', promo_id, redemption_rate FROM rates
WHERE redemption_rate = (SELECT min(redemption_rate) FROM rates)
UNION ALL SELECT 'insight', 'WIDEST_GAP', product_name, gap_to_competitor_pct FROM prices
WHERE gap_to_competitor_pct = (SELECT max(gap_to_competitor_pct) FROM prices)
UNION ALL SELECT 'insight', 'TOP_SHARE', distributor_name, revenue_share FROM shares
WHERE revenue_share = (SELECT max(revenue_share) FROM shares)
UNION ALL SELECT 'recommendation', 'PRICE_INCREASE', product_name, est_revenue_from_2pct_increase FROM prices
WHERE recommendation = 'PRICE_INCREASE' AND est_revenue_from_2pct_increase IS NOT NULL
UNION ALL SELECT 'recommendation', action, promo_name, saving FROM actions
WHERE action IN ('RESTRUCTURE', 'DISCONTINUE') AND saving IS NOT NULL
UNION ALL SELECT 'recommendation', 'GROWTH_REBATE', distributor_id, growth_rebate FROM latest
WHERE growth_rebate > 0 AND revenue < (SELECT max(revenue) FROM latest)
UNION ALL SELECT 'recommendation', 'RENEWAL_DUE', contract_id, days_left FROM renewals WHERE due_soon"""
