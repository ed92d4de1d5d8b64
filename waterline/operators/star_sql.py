"""SQL statements of what the star-schema build and its reports compute.

They state each result in plain SQL over the raw tables registered as views
under their own names (``txn_lines`` and the six masters), so a second engine
can check the Spark jobs.  ``STAR_SCHEMA_CTES`` is the common chain: current
versions, validation, campaign and price-factor lookup, pricing and the
``fact`` itself; each report appends its own common table expressions.
"""

from __future__ import annotations

# Common table expressions from the raw feed to the priced fact (``fact``).
STAR_SCHEMA_CTES = r"""dedup AS (SELECT DISTINCT * FROM txn_lines),
versions AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY transaction_id) AS max_loaded_at,
           count(*) OVER (PARTITION BY transaction_id) AS version_count
    FROM dedup),
current_lines AS (
    SELECT transaction_id,
           CASE WHEN count(*) = 1 THEN any_value(transaction_date) END AS transaction_date,
           max(loaded_at) AS loaded_at,
           CASE WHEN count(*) = 1 THEN any_value(product_id) END AS product_id,
           CASE WHEN count(*) = 1 THEN any_value(distributor_id) END AS distributor_id,
           CASE WHEN count(*) = 1 THEN any_value(quantity_boxes) END AS quantity_boxes,
           CASE WHEN count(*) = 1 THEN any_value(discount_pct) END AS discount_pct,
           CASE WHEN count(*) = 1 THEN any_value(redeemed) END AS redeemed,
           CASE WHEN count(*) = 1 THEN any_value(line_status) END AS line_status,
           CASE WHEN count(*) = 1 THEN any_value(source_system) END AS source_system,
           CASE WHEN count(*) = 1 THEN any_value(remarks) END AS remarks,
           any_value(version_count) AS version_count,
           count(*) > 1 AS conflict
    FROM versions WHERE loaded_at = max_loaded_at
    GROUP BY transaction_id),
checked AS (
    SELECT c.*, s.product_name, s.family, s.lens_type, s.replacement,
           s.list_price_per_lens AS base_list_price, s.cogs_per_lens,
           p.distributor_name, p.tier AS distributor_tier, p.sales_region AS region,
           CASE WHEN c.conflict THEN 'conflict'
                WHEN c.line_status = 'CANCELLED' THEN 'cancelled'
                WHEN s.product_id IS NULL THEN 'unknown_product'
                WHEN p.distributor_id IS NULL THEN 'unknown_distributor'
                WHEN c.quantity_boxes IS NULL OR c.quantity_boxes <= 0 THEN 'bad_quantity'
                WHEN c.discount_pct IS NULL OR c.discount_pct < 0 OR c.discount_pct >= 1 THEN 'bad_discount'
           END AS reason
    FROM current_lines c
    LEFT JOIN sku_master s ON c.product_id = s.product_id
    LEFT JOIN channel_partners p ON c.distributor_id = p.distributor_id),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
family_lists AS (
    SELECT promo_id,
           list_filter(
               list_transform(
                   string_split(regexp_replace(regexp_replace(trim(eligible_families, E' \t\n\r'), '^\[', ''), '\]$', ''), ','),
                   lambda x: CASE WHEN length(trim(x, E' \t\n\r')) >= 2
                              AND ((starts_with(trim(x, E' \t\n\r'), '''') AND ends_with(trim(x, E' \t\n\r'), ''''))
                                OR (starts_with(trim(x, E' \t\n\r'), '"') AND ends_with(trim(x, E' \t\n\r'), '"')))
                             THEN substr(trim(x, E' \t\n\r'), 2, length(trim(x, E' \t\n\r')) - 2)
                             ELSE trim(x, E' \t\n\r') END),
               lambda x: length(x) > 0) AS families
    FROM rebate_programs),
program_families AS (
    SELECT promo_id, CAST(generate_subscripts(families, 1) AS INTEGER) AS position, unnest(families) AS family
    FROM family_lists),
eligible AS (
    SELECT v.transaction_id, r.promo_id, r.reward_amount, r.promo_type,
           row_number() OVER (PARTITION BY v.transaction_id ORDER BY r.priority, r.promo_id) AS rn
    FROM valid v
    JOIN program_families f ON f.family = v.family
    JOIN rebate_programs r ON r.promo_id = f.promo_id
    WHERE v.transaction_date BETWEEN r.start_date AND r.end_date),
factors AS (
    SELECT v.transaction_id, pf.factor,
           row_number() OVER (PARTITION BY v.transaction_id ORDER BY pf.valid_from DESC, pf.factor_id DESC) AS rn
    FROM valid v JOIN price_factors pf ON v.transaction_date BETWEEN pf.valid_from AND pf.valid_to),
lines_in AS (
    SELECT v.*, CAST(coalesce(fa.factor, 1) AS DECIMAL(9,4)) AS factor,
           e.promo_id AS eligible_promo_id, e.reward_amount, e.promo_type,
           CASE WHEN v.replacement = 'Daily' THEN 90 ELSE 6 END AS lenses_per_box,
           CAST(v.discount_pct AS DECIMAL(9,4)) AS d,
           coalesce(v.redeemed, false) AS redeemed_flag
    FROM valid v
    LEFT JOIN (SELECT * FROM factors WHERE rn = 1) fa ON fa.transaction_id = v.transaction_id
    LEFT JOIN (SELECT * FROM eligible WHERE rn = 1) e ON e.transaction_id = v.transaction_id),
exact_prices AS (
    SELECT *, quantity_boxes * lenses_per_box AS total_lenses,
           CAST(base_list_price * factor AS DECIMAL(20,8)) AS exact_list,
           CAST(CAST(base_list_price * factor AS DECIMAL(20,8)) * (1 - d) AS DECIMAL(24,12)) AS exact_net_price
    FROM lines_in),
exact_money AS (
    SELECT *, exact_list * CAST(total_lenses AS DECIMAL(10,0)) AS exact_gross,
           CAST(exact_net_price * CAST(total_lenses AS DECIMAL(10,0)) AS DECIMAL(30,12)) AS exact_net,
           cogs_per_lens * CAST(total_lenses AS DECIMAL(10,0)) AS exact_cost
    FROM exact_prices),
priced AS (
    SELECT *,
           CAST(round(exact_list, 4) AS DECIMAL(12,4)) AS list_price_per_lens,
           d AS discount_pct_rounded,
           CAST(round(exact_net_price, 4) AS DECIMAL(12,4)) AS net_price_per_lens,
           CAST(round(exact_gross, 2) AS DECIMAL(18,2)) AS gross_revenue,
           CAST(round(exact_net, 2) AS DECIMAL(18,2)) AS net_revenue,
           CAST(round(exact_cost, 2) AS DECIMAL(18,2)) AS total_cogs,
           CAST(round(exact_net - exact_cost, 2) AS DECIMAL(18,2)) AS gross_margin,
           CAST(CASE WHEN cogs_per_lens IS NULL THEN NULL
                     WHEN exact_net <= 0 THEN 0
                     ELSE CAST(round(CAST((exact_net - exact_cost) / exact_net AS DECIMAL(38,10)), 4) AS DOUBLE)
                END AS DECIMAL(9,4)) AS margin_pct_rounded,
           CAST(CASE WHEN redeemed_flag AND eligible_promo_id IS NOT NULL THEN reward_amount ELSE 0 END AS DECIMAL(18,2)) AS rebate_amount,
           CASE WHEN redeemed_flag AND eligible_promo_id IS NOT NULL THEN eligible_promo_id END AS rebate_promo_id,
           CAST(CASE WHEN eligible_promo_id IS NULL THEN 0
                     ELSE round(reward_amount * CASE promo_type WHEN 'New Fit' THEN 0.45 WHEN 'Repurchase' THEN 0.52
                                                                WHEN 'Annual' THEN 0.40 WHEN 'Switch' THEN 0.35
                                                                ELSE 0.30 END, 2) END AS DECIMAL(18,2)) AS expected_rebate,
           CAST(month(transaction_date) AS INTEGER) AS month,
           CAST(quarter(transaction_date) AS INTEGER) AS quarter,
           ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month(transaction_date)] AS month_name,
           CAST(year(transaction_date) AS INTEGER) AS year
    FROM exact_money),
fact AS (
    SELECT transaction_id, transaction_date, product_id, product_name, family, lens_type, replacement,
           distributor_id, distributor_name, distributor_tier, region, quantity_boxes, lenses_per_box,
           CAST(total_lenses AS INTEGER) AS total_lenses, list_price_per_lens,
           discount_pct_rounded AS discount_pct, net_price_per_lens, cogs_per_lens, gross_revenue, net_revenue,
           total_cogs, gross_margin, margin_pct_rounded AS margin_pct, rebate_amount, rebate_promo_id, month, quarter,
           month_name, year, eligible_promo_id, expected_rebate
    FROM priced)
"""


def with_star(body: str) -> str:
    """A full statement: the star-schema chain followed by ``body``.

    ``body`` either starts with a comma (more common table expressions, then
    the final SELECT) or is the final SELECT itself.
    """
    body = body.strip()
    return "WITH " + STAR_SCHEMA_CTES + ("" if body.startswith(",") else " ") + body


# Rival benchmark per segment, rounded to 4 places.
BENCHMARK_CTE = """bench AS (SELECT lens_type, replacement, CAST(round(CAST(avg(est_wholesale_price) AS DECIMAL(38,10)), 4) AS DOUBLE) AS benchmark
                     FROM rival_prices GROUP BY lens_type, replacement)"""

# Rival benchmark per segment, unrounded.
EXACT_BENCHMARK_CTE = """bench_exact AS (SELECT lens_type, replacement, avg(CAST(est_wholesale_price AS DOUBLE)) AS benchmark
                     FROM rival_prices GROUP BY lens_type, replacement)"""

# Each distributor's contract with the latest end date (ties: greatest id).
LATEST_CONTRACT_CTE = """latest_contract AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY distributor_id ORDER BY end_date DESC, contract_id DESC) AS rn
                   FROM partner_contracts) WHERE rn = 1)"""

# Family and segment pricing with the unrounded benchmark (``fa``).
FAMILY_ANALYSIS_CTES = """, bench_exact AS (SELECT lens_type, replacement, avg(CAST(est_wholesale_price AS DOUBLE)) AS benchmark
                     FROM rival_prices GROUP BY lens_type, replacement),
fa AS (SELECT g.*, b.benchmark AS competitor_avg,
              CASE WHEN g.avg_net < 0.97 * b.benchmark THEN 'Below Market'
                   WHEN g.avg_net > 1.03 * b.benchmark THEN 'Above Market' ELSE 'At Market / No Comp' END AS price_position
       FROM (SELECT family, lens_type, replacement, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
                    CAST(sum(total_lenses) AS BIGINT) AS volume, CAST(avg(list_price_per_lens) AS DOUBLE) AS avg_list,
                    CAST(avg(net_price_per_lens) AS DOUBLE) AS avg_net, CAST(avg(discount_pct) AS DOUBLE) AS avg_discount,
                    CAST(avg(margin_pct) AS DOUBLE) AS avg_margin
             FROM fact GROUP BY family, lens_type, replacement) g
       LEFT JOIN bench_exact b ON g.lens_type = b.lens_type AND g.replacement = b.replacement)"""

# Distributor scorecard per name and tier (``sc``).
DISTRIBUTOR_SCORECARD_CTES = """, sc AS (
    SELECT distributor_name, distributor_tier, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
           CAST(sum(total_lenses) AS BIGINT) AS volume, CAST(avg(discount_pct) AS DOUBLE) AS avg_discount,
           CAST(avg(margin_pct) AS DOUBLE) AS avg_margin, count(*) AS txn_count,
           100 * sum(net_revenue) / (SELECT sum(net_revenue) FROM fact) AS revenue_share,
           sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp,
           CAST(round(CAST(100 * (sum(net_revenue) / nullif(sum(total_lenses), 0))
                 / (SELECT sum(net_revenue) / sum(total_lenses) FROM fact) AS DECIMAL(38,10)), 0) AS DOUBLE) AS price_index
    FROM fact GROUP BY distributor_name, distributor_tier)"""

# Campaign results over redeemed lines (``ps``).
PROMOTION_SUMMARY_CTES = """, ps AS (
    SELECT r.promo_name, r.promo_type, count(*) AS redemptions, CAST(sum(f.net_revenue) AS DOUBLE) AS net_revenue,
           CAST(sum(f.rebate_amount) AS DOUBLE) AS rebate_cost, CAST(sum(f.gross_margin) AS DOUBLE) AS gross_margin,
           sum(f.net_revenue) / nullif(sum(f.rebate_amount), 0) AS revenue_roi,
           (sum(f.gross_margin) - sum(f.rebate_amount)) / nullif(sum(f.rebate_amount), 0) AS net_roi
    FROM fact f JOIN rebate_programs r ON f.rebate_promo_id = r.promo_id
    WHERE f.rebate_amount > 0 GROUP BY r.promo_name, r.promo_type)"""

# Per-product gap to the unrounded benchmark (``po``).
PRICE_OPPORTUNITIES_CTES = """, bench_exact AS (SELECT lens_type, replacement, avg(CAST(est_wholesale_price AS DOUBLE)) AS benchmark
                     FROM rival_prices GROUP BY lens_type, replacement),
po AS (SELECT g.*, b.benchmark AS competitor_avg,
              CAST(round(CAST(100 * (b.benchmark - g.avg_net) / nullif(b.benchmark, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS gap_pct,
              CAST(round(g.net_exact * 0.02, 0) AS DOUBLE) AS est_2pct_increase
       FROM (SELECT product_name, family, lens_type, replacement, CAST(avg(net_price_per_lens) AS DOUBLE) AS avg_net,
                    CAST(avg(margin_pct) AS DOUBLE) AS avg_margin, CAST(sum(total_lenses) AS BIGINT) AS volume,
                    CAST(sum(net_revenue) AS DOUBLE) AS net_revenue, sum(net_revenue) AS net_exact
             FROM fact WHERE product_id IN (SELECT product_id FROM sku_master)
             GROUP BY product_name, family, lens_type, replacement) g
       LEFT JOIN bench_exact b ON g.lens_type = b.lens_type AND g.replacement = b.replacement)"""

# Quarterly and monthly rows of the latest year (``periods``).
PERIOD_ROWS_CTES = """, target AS (SELECT max(year) AS y FROM fact),
periods AS (
    SELECT 'quarterly' AS section, quarter AS period, 'Q' || quarter AS label, CAST(trunc(sum(net_revenue)) AS BIGINT) AS revenue,
           CAST(trunc(sum(rebate_amount)) AS BIGINT) AS rebate, CAST(round(CAST(sum(net_revenue) / sum(total_lenses) AS DECIMAL(38,10)), 4) AS DOUBLE) AS asp,
           count(*) AS lines, sum(total_lenses) AS lenses
    FROM fact WHERE year = (SELECT y FROM target) GROUP BY quarter
    UNION ALL
    SELECT 'monthly', month, any_value(month_name), NULL, NULL, CAST(round(CAST(sum(net_revenue) / sum(total_lenses) AS DECIMAL(38,10)), 4) AS DOUBLE), count(*), sum(total_lenses)
    FROM fact WHERE year = (SELECT y FROM target) GROUP BY month)"""

# Eligible and redeemed lines per campaign (``er``).
ELIGIBLE_RATE_CTES = """, er AS (
    SELECT r.promo_id, r.promo_name, r.promo_type,
           (SELECT count(*) FROM fact f WHERE f.eligible_promo_id = r.promo_id) AS eligible_lines,
           (SELECT count(*) FROM fact f WHERE f.rebate_promo_id = r.promo_id) AS redeemed_lines
    FROM rebate_programs r)"""

# Campaign tiles (``cs``).
CAMPAIGN_STATUS_CTES = """, ps AS (
    SELECT r.promo_name, r.promo_type, count(*) AS redemptions, CAST(sum(f.net_revenue) AS DOUBLE) AS net_revenue,
           CAST(sum(f.rebate_amount) AS DOUBLE) AS rebate_cost, CAST(sum(f.gross_margin) AS DOUBLE) AS gross_margin,
           sum(f.net_revenue) / nullif(sum(f.rebate_amount), 0) AS revenue_roi,
           (sum(f.gross_margin) - sum(f.rebate_amount)) / nullif(sum(f.rebate_amount), 0) AS net_roi
    FROM fact f JOIN rebate_programs r ON f.rebate_promo_id = r.promo_id
    WHERE f.rebate_amount > 0 GROUP BY r.promo_name, r.promo_type), er AS (
    SELECT r.promo_id, r.promo_name, r.promo_type,
           (SELECT count(*) FROM fact f WHERE f.eligible_promo_id = r.promo_id) AS eligible_lines,
           (SELECT count(*) FROM fact f WHERE f.rebate_promo_id = r.promo_id) AS redeemed_lines
    FROM rebate_programs r),
rw AS (SELECT promo_name, arg_min(reward_amount, (priority, promo_id)) AS reward FROM rebate_programs GROUP BY promo_name),
rates AS (SELECT promo_name, sum(redeemed_lines) AS red, sum(eligible_lines) AS elig FROM er GROUP BY promo_name),
cs AS (
    SELECT ps.promo_name AS n, ps.promo_type AS t, CAST(trunc(rw.reward) AS BIGINT) AS rw, ps.redemptions AS rd,
           CAST(trunc(ps.rebate_cost) AS BIGINT) AS sp, CAST(trunc(ps.net_revenue) AS BIGINT) AS ir,
           CAST(coalesce(trunc(100.0 * rates.red / nullif(rates.elig, 0)), 0) AS BIGINT) AS rt,
           round(ps.revenue_roi, 1) AS roi,
           CASE WHEN ps.revenue_roi >= 3 THEN 'g' WHEN ps.revenue_roi >= 1.5 THEN 'a' ELSE 'r' END AS s,
           CASE WHEN ps.revenue_roi >= 3 THEN 'High ROI' WHEN ps.revenue_roi >= 1.5 THEN 'Moderate' ELSE 'Below Target' END AS status
    FROM ps LEFT JOIN rw ON rw.promo_name = ps.promo_name LEFT JOIN rates ON rates.promo_name = ps.promo_name)"""

# Top ten family-segment tiles (``tpm``).
TOP_PRODUCT_MATRIX_CTES = """, bench_exact AS (SELECT lens_type, replacement, avg(CAST(est_wholesale_price AS DOUBLE)) AS benchmark
                     FROM rival_prices GROUP BY lens_type, replacement),
fa AS (SELECT g.*, b.benchmark AS competitor_avg,
              CASE WHEN g.avg_net < 0.97 * b.benchmark THEN 'Below Market'
                   WHEN g.avg_net > 1.03 * b.benchmark THEN 'Above Market' ELSE 'At Market / No Comp' END AS price_position
       FROM (SELECT family, lens_type, replacement, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
                    CAST(sum(total_lenses) AS BIGINT) AS volume, CAST(avg(list_price_per_lens) AS DOUBLE) AS avg_list,
                    CAST(avg(net_price_per_lens) AS DOUBLE) AS avg_net, CAST(avg(discount_pct) AS DOUBLE) AS avg_discount,
                    CAST(avg(margin_pct) AS DOUBLE) AS avg_margin
             FROM fact GROUP BY family, lens_type, replacement) g
       LEFT JOIN bench_exact b ON g.lens_type = b.lens_type AND g.replacement = b.replacement),
fam_list AS (SELECT family, avg(list_price_per_lens) AS lp FROM fact GROUP BY family),
tpm AS (
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, fa.family, lens_type, replacement) AS INTEGER) AS rank,
       CASE WHEN lens_type = 'Sphere' THEN fa.family ELSE fa.family || ' ' || lens_type END AS n,
       lens_type AS t, replacement AS rp, CAST(round(fl.lp, 2) AS DOUBLE) AS lp, round(avg_list, 2) AS alp,
       round(avg_net, 2) AS np, round(avg_discount * 100, 1) AS d, round(avg_margin * 100, 1) AS mg,
       CAST(round(CAST(competitor_avg AS DECIMAL(38,10)), 2) AS DOUBLE) AS cp, CAST(trunc(net_revenue) AS BIGINT) AS rv, price_position AS position,
       CASE WHEN price_position = 'Below Market' THEN 'g' ELSE 'p' END AS ps
FROM fa LEFT JOIN fam_list fl ON fl.family = fa.family
ORDER BY rank LIMIT 10)"""
