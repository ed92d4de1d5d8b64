"""Quarter figures as known at their close, and repair of mistyped order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.numeric import dec, fraction
from waterline.functions.text import trim_space
from waterline.operators.fact import PricingMasters, price_lines
from waterline.operators.findings import GROWTH_REBATE_SQL
from waterline.operators.lines import line_state, resolve_state, split_resent, utc_date, with_rejection_reason
from waterline.operators.reports import all_rows, quarter_index
from waterline.operators.star_sql import with_star
from waterline.schemas import MONEY
from waterline.session import reliable_checkpoint


def closing_date(date: Column, close_days: int = 14) -> Column:
    """The UTC day at whose start the quarter of ``date`` closes."""
    return F.date_add(F.last_day(F.add_months(F.trunc(date, "quarter"), 2)), close_days + 1)


def closed_lines(lines: DataFrame, masters: PricingMasters, close_days: int = 14) -> DataFrame:
    """Each quarter's valid, priced lines from what was delivered before its close.

    A version also counts towards the other quarters its id was ever dated in, where
    it may replace an older one; few ids have such versions.
    """
    closes = closing_date(F.col("transaction_date"), close_days)
    in_time = utc_date(F.col("loaded_at")) < F.col("closes")
    once, several = split_resent(lines)
    dated = several.withColumn("closes", closes)
    moved = dated.groupBy("transaction_id").agg(F.collect_set("closes").alias("all")).where(F.size("all") > 1)
    elsewhere = dated.join(moved, "transaction_id").withColumn(
        "closes", F.explode(F.array_except("all", F.array("closes")))).drop("all")
    known = dated.unionByName(elsewhere).where(in_time)
    current = resolve_state(line_state(known, by=("transaction_id", "closes")), extra=("closes",))
    current = current.where(F.col("closes") == closes).unionByName(once.withColumn("closes", closes).where(in_time))
    checked = with_rejection_reason(current, masters.skus, masters.partners)
    return price_lines(checked.where(F.col("reason").isNull()), masters).select(
        "transaction_id", "net_revenue", "rebate_amount", "closes", "year", "quarter")


def restatement(closed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per quarter: revenue and rebates at the close and now, and the lines that make the difference."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("transaction_id", "year", "quarter", F.col("net_revenue").alias(f"{prefix}_net"),
                         F.col("rebate_amount").alias(f"{prefix}_rebate"))

    j = side(closed, "old").join(side(fact, "new"), ["transaction_id", "year", "quarter"], "full")
    old, new, old_rebate, new_rebate = (F.col(c) for c in ("old_net", "new_net", "old_rebate", "new_rebate"))
    added, removed = old.isNull(), new.isNull()
    corrected = (old != new) | (old_rebate != new_rebate)

    def money(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name)

    return j.groupBy("year", "quarter").agg(
        money(old, "closed_revenue"), money(old_rebate, "closed_rebate"), money(new, "current_revenue"),
        money(new_rebate, "current_rebate"), F.count_if(added).alias("added_lines"),
        F.count_if(removed).alias("removed_lines"), F.count_if(corrected).alias("corrected_lines"),
        money(F.when(added, new), "added_revenue"), money(F.when(removed, -old), "removed_revenue"),
        money(F.when(corrected, new - old), "corrected_revenue"))


# Figures as known at every close -----------------------------------------------------------

def amounts_by_close(lines: DataFrame, masters: PricingMasters, close_days: int = 14) -> DataFrame:
    """What each quarter close made known: (distributor_id, quarter_no, close_no, lines, revenue, rebate).

    The figures of a quarter as known at a close are the sums over all closes up to that one.  A line delivered before
    one close counts once; one that changed later is taken back there and counts as changed.  Quarters
    and closes have running numbers.
    """
    first = closing_date(F.date_sub(utc_date(F.col("loaded_at")), close_days), close_days)
    known = lines.withColumn("close", first)
    changed = known.groupBy("transaction_id").agg(F.collect_set("close").alias("closes")).where(F.size("closes") > 1)
    known = known.join(changed, "transaction_id", "left")
    known = known.withColumn("close", F.explode(F.coalesce(
        F.filter("closes", lambda c: c >= F.col("close")), F.array("close"))))
    known = known.withColumn("until", F.array_min(F.filter("closes", lambda c: c > F.col("close"))))
    state = resolve_state(line_state(known, by=("transaction_id", "close", "until")), extra=("close", "until"))
    checked = with_rejection_reason(state, masters.skus, masters.partners)
    priced = price_lines(checked.where(F.col("reason").isNull()), masters)
    steps = F.array(F.struct(F.col("close"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("close"), F.lit(-1).alias("sign")))
    rows = priced.select("distributor_id", "year", "quarter", "net_revenue", "rebate_amount", F.explode(steps).alias("step"))
    day = F.date_sub("step.close", close_days + 1)
    return rows.where("step.close IS NOT NULL").groupBy(
        "distributor_id", quarter_index(F.col("year"), F.col("quarter")).alias("quarter_no"),
        quarter_index(F.year(day), F.quarter(day)).alias("close_no")).agg(
        F.sum("step.sign").alias("lines"), F.sum(F.col("net_revenue") * F.col("step.sign")).cast(MONEY).alias("revenue"),
        F.sum(F.col("rebate_amount") * F.col("step.sign")).cast(MONEY).alias("rebate"))


def _at_every_close(amounts: DataFrame, *keys: str) -> DataFrame:
    """The figures of every quarter at its own close and all later ones, up to the last."""
    values = ["lines", "revenue", "rebate"]
    known = amounts.withColumn("close_no", F.greatest("close_no", "quarter_no")).groupBy(*keys, "quarter_no", "close_no").agg(
        *[F.sum(v).alias(v) for v in values])
    grid = known.select(*keys, F.min("quarter_no").over(all_rows()).alias("first_no"),
                        F.max("close_no").over(all_rows()).alias("last_no")).distinct()
    grid = grid.select(*keys, F.explode(F.sequence("first_no", "last_no")).alias("quarter_no"), "last_no")
    grid = grid.select(*keys, "quarter_no", F.explode(F.sequence("quarter_no", "last_no")).alias("close_no"))
    so_far = Window.partitionBy(*keys, "quarter_no").orderBy("close_no")
    return grid.join(known, [*keys, "quarter_no", "close_no"], "left").select(
        *keys, "quarter_no", "close_no", *[F.coalesce(F.sum(v).over(so_far), F.lit(0)).alias(v) for v in values])


def _calendar(number: str = "quarter_no") -> list[Column]:
    return [F.floor(F.col(number) / 4).cast("int").alias("year"), (F.pmod(number, F.lit(4)) + 1).cast("int").alias("quarter")]


def open_quarter_nowcast(amounts: DataFrame) -> DataFrame:
    """Each quarter's figures at its close, what they were expected to become, and what they are now (``amounts_by_close``).

    Late, corrected and cancelled lines change a quarter at the closes after its own.  The change from each close to the
    next is learned from all earlier quarters that had seen it by then, and applied to the closed figures.
    """
    known = reliable_checkpoint(_at_every_close(amounts))
    quarter = Window.partitionBy("quarter_no").orderBy("close_no")
    values = ("revenue", "rebate")
    steps = known.select("close_no", (F.col("close_no") - F.col("quarter_no")).alias("age"), *values,
                         *[F.lag(v).over(quarter).alias(f"old_{v}") for v in values]).where("age > 0")
    # A step that ends at one close is known there, together with those of the same age that ended before.
    seen = Window.partitionBy("age").orderBy("close_no")
    growth = steps.select("close_no", "age", *[
        F.coalesce(fraction(F.sum(v).over(seen), F.sum(f"old_{v}").over(seen)), F.lit(1.0)).alias(v) for v in values])

    def grown(value: str) -> Column:
        return F.aggregate("steps", F.lit(1.0), lambda product, step: product * step[value])

    learned = growth.groupBy("close_no").agg(F.sort_array(F.collect_list(F.struct("age", *values))).alias("steps")).select(
        F.col("close_no").alias("quarter_no"), *[grown(v).alias(f"{v}_growth") for v in values])
    closed = known.where("close_no = quarter_no").select("quarter_no", "lines", *[F.col(v).alias(f"closed_{v}") for v in values])
    current = amounts.groupBy("quarter_no").agg(F.sum("lines").alias("current_lines"), *[F.sum(v).alias(f"current_{v}") for v in values])
    j = closed.join(current, "quarter_no").join(learned, "quarter_no", "left").where("lines > 0 OR current_lines > 0")

    def estimate(value: str) -> Column:
        growth = F.coalesce(F.col(f"{value}_growth"), F.lit(1.0))
        return F.greatest(F.col(f"closed_{value}").cast("double") * growth, F.lit(0.0)).alias(f"estimated_{value}")

    return j.select(*_calendar(), *[F.col(f"closed_{v}").cast(MONEY) for v in values], *map(estimate, values),
                    *[F.col(f"current_{v}").cast(MONEY) for v in values])


def growth_rebates_at_closes(amounts: DataFrame, partners: DataFrame, threshold: str = "1.10", rate: str = "0.01") -> DataFrame:
    """(distributor_id, year, quarter, earned, paid_to_date): each distributor's growth rebate as known at every quarter's close.

    ``earned`` is for the quarter itself, ``paid_to_date`` for all quarters up to it.  Distributors without lines have zeros.
    """
    known = _at_every_close(amounts.select("distributor_id", "quarter_no", "close_no", "lines", "revenue", "rebate"), "distributor_id")
    before = Window.partitionBy("distributor_id", "close_no").orderBy("quarter_no")
    revenue = F.when(F.col("lines") > 0, F.col("revenue"))
    excess = revenue - dec(threshold) * F.lag(revenue).over(before)
    due = known.select("distributor_id", "quarter_no", "close_no", F.round(
        F.when(excess > 0, dec(rate) * excess).otherwise(dec("0")), 2).cast(MONEY).alias("due"))
    own = due.groupBy("distributor_id", "close_no").agg(
        F.sum(F.when(F.col("quarter_no") == F.col("close_no"), F.col("due"))).alias("earned"), F.sum("due").alias("paid_to_date"))
    figures = amounts.groupBy("quarter_no").agg(
        F.sum("lines").alias("now"), F.sum(F.when(F.col("close_no") <= F.col("quarter_no"), F.col("lines"))).alias("closed"))
    quarters = figures.where("now > 0 OR closed > 0").agg(F.collect_set("quarter_no")).scalar()
    rows = partners.select("distributor_id", F.explode(quarters).alias("close_no"))
    none = F.lit(0)
    return rows.join(own, ["distributor_id", "close_no"], "left").select(
        "distributor_id", *_calendar("close_no"), F.coalesce("earned", none).cast(MONEY).alias("earned"),
        F.coalesce("paid_to_date", none).cast(MONEY).alias("paid_to_date"))


def settlements(statements: DataFrame) -> DataFrame:
    """What each statement pays: the amount due to date less what earlier statements paid."""
    earlier = F.lag("paid_to_date", 1, 0).over(Window.partitionBy("distributor_id").orderBy("year", "quarter"))
    payable = (F.col("paid_to_date") - earlier).cast(MONEY)
    return statements.select("distributor_id", "year", "quarter", "earned", (payable - F.col("earned")).cast(MONEY).alias("adjustment"),
                             payable.alias("payable"), "paid_to_date")


# Repair ---------------------------------------------------------------------------

def _known_id(lines: DataFrame, master: DataFrame, name: str) -> DataFrame:
    """``lines`` with column ``_<name>``: the one id of the master that differs in case and outer space at most."""
    def plain(c: str) -> Column:
        return F.lower(trim_space(F.col(c)))

    known = master.groupBy(plain(name).alias("_plain")).agg(F.min(name).alias(f"_{name}"), F.count(name).alias("_n"))
    return lines.join(known.where("_n = 1").drop("_n"), plain(name) == F.col("_plain"), "left").drop("_plain")


def repaired_lines(rejected: DataFrame, skus: DataFrame, partners: DataFrame) -> DataFrame:
    """Rejected current lines with mistyped ids and discounts mended and validated again.

    An id that differs from exactly one master id only in case or outer white space
    becomes that id; a discount from 1 to below 100 was keyed as a percent.
    ``repairs`` names the changed columns; ``reason`` is what is still wrong, NULL if nothing.
    """
    lines = _known_id(_known_id(rejected, skus, "product_id"), partners, "distributor_id")
    percent = (F.col("discount_pct") >= 1) & (F.col("discount_pct") < 100)
    mended = {"discount_pct": F.when(percent, F.col("discount_pct") / 100).otherwise(F.col("discount_pct")),
              "distributor_id": F.coalesce("_distributor_id", "distributor_id"),
              "product_id": F.coalesce("_product_id", "product_id")}
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(v), F.lit(c)) for c, v in mended.items()])
    lines = lines.withColumns({"repairs": F.array_compact(changed), **mended}).drop("_product_id", "_distributor_id")
    return with_rejection_reason(lines, skus, partners)


# SQL statement of the restatement, for checking on a second engine ------------------------

_FACT_ONLY = "SELECT transaction_id, year, quarter, net_revenue, rebate_amount FROM fact"
_QUARTERS = [(year, quarter) for year in (2025, 2026) for quarter in (1, 2, 3, 4)]


def _closed_sql(year: int, quarter: int) -> str:
    """The quarter's lines over what was loaded before its close."""
    close = f"make_timestamptz({year + quarter // 4}, {quarter % 4 * 3 + 1}, 15, 0, 0, 0, 'UTC')"
    chain = with_star(_FACT_ONLY).replace("FROM txn_lines", f"FROM (SELECT * FROM txn_lines WHERE loaded_at < {close})")
    return f"SELECT * FROM ({chain}) WHERE year = {year} AND quarter = {quarter}"


QUARTER_CLOSE_RESTATEMENT_SQL = f"""
WITH o AS ({' UNION ALL '.join(_closed_sql(y, q) for y, q in _QUARTERS)}), n AS ({with_star(_FACT_ONLY)})
SELECT coalesce(o.year, n.year) AS year, coalesce(o.quarter, n.quarter) AS quarter,
       coalesce(sum(o.net_revenue), 0) AS closed_revenue, coalesce(sum(o.rebate_amount), 0) AS closed_rebate,
       coalesce(sum(n.net_revenue), 0) AS current_revenue, coalesce(sum(n.rebate_amount), 0) AS current_rebate,
       count(*) FILTER (WHERE o.year IS NULL) AS added_lines, count(*) FILTER (WHERE n.year IS NULL) AS removed_lines,
       count(*) FILTER (WHERE o.net_revenue <> n.net_revenue OR o.rebate_amount <> n.rebate_amount) AS corrected_lines,
       coalesce(sum(n.net_revenue) FILTER (WHERE o.year IS NULL), 0) AS added_revenue,
       coalesce(-sum(o.net_revenue) FILTER (WHERE n.year IS NULL), 0) AS removed_revenue,
       coalesce(sum(n.net_revenue - o.net_revenue), 0) AS corrected_revenue
FROM o FULL JOIN n ON n.transaction_id = o.transaction_id AND n.year = o.year AND n.quarter = o.quarter
GROUP BY 1, 2"""



def _rebates_sql(year: int, quarter: int) -> str:
    """All growth rebates over what was loaded before the quarter's close."""
    close = f"make_timestamptz({year + quarter // 4}, {quarter % 4 * 3 + 1}, 15, 0, 0, 0, 'UTC')"
    chain = GROWTH_REBATE_SQL.replace("FROM txn_lines", f"FROM (SELECT * FROM txn_lines WHERE loaded_at < {close})")
    return f"SELECT *, {year * 4 + quarter - 1} AS close_no FROM ({chain}) WHERE year * 4 + quarter - 1 <= {year * 4 + quarter - 1}"


GROWTH_REBATE_SETTLEMENT_SQL = f"""
WITH e AS ({' UNION ALL '.join(_rebates_sql(y, q) for y, q in _QUARTERS)}),
q AS (SELECT year, quarter, year * 4 + quarter - 1 AS close_no FROM ({QUARTER_CLOSE_RESTATEMENT_SQL})),
s AS (SELECT p.distributor_id, q.year, q.quarter, q.close_no,
             CAST(coalesce(sum(e.growth_rebate) FILTER (WHERE e.year * 4 + e.quarter - 1 = q.close_no), 0) AS DECIMAL(18,2)) AS earned,
             CAST(coalesce(sum(e.growth_rebate), 0) AS DECIMAL(18,2)) AS paid_to_date
      FROM channel_partners p CROSS JOIN q LEFT JOIN e ON e.distributor_id = p.distributor_id AND e.close_no = q.close_no GROUP BY ALL),
t AS (SELECT *, paid_to_date - lag(paid_to_date, 1, 0) OVER (PARTITION BY distributor_id ORDER BY close_no) AS payable FROM s)
SELECT distributor_id, year, quarter, earned, payable - earned AS adjustment, payable, paid_to_date FROM t"""

# The repaired feed is built as a new feed of one version per line.
QUARANTINE_REPAIR_REPLAY_SQL = with_star(""", plain_sku AS (
    SELECT lower(trim(product_id, E' \\t\\n\\r')) AS k, min(product_id) AS id FROM sku_master GROUP BY 1 HAVING count(*) = 1),
plain_partner AS (
    SELECT lower(trim(distributor_id, E' \\t\\n\\r')) AS k, min(distributor_id) AS id FROM channel_partners GROUP BY 1 HAVING count(*) = 1),
m AS (SELECT c.transaction_id, coalesce(s.id, c.product_id) AS product_id, coalesce(p.id, c.distributor_id) AS distributor_id,
             CASE WHEN c.discount_pct >= 1 AND c.discount_pct < 100 THEN c.discount_pct / 100 ELSE c.discount_pct END AS discount_pct,
             c.product_id AS old_product, c.distributor_id AS old_distributor, c.discount_pct AS old_discount
      FROM checked c LEFT JOIN plain_sku s ON s.k = lower(trim(c.product_id, E' \\t\\n\\r'))
      LEFT JOIN plain_partner p ON p.k = lower(trim(c.distributor_id, E' \\t\\n\\r'))
      WHERE c.reason IS NOT NULL AND NOT c.conflict AND c.line_status <> 'CANCELLED' AND c.quantity_boxes > 0)
SELECT m.transaction_id, list_filter([CASE WHEN m.discount_pct IS DISTINCT FROM old_discount THEN 'discount_pct' END,
       CASE WHEN m.distributor_id IS DISTINCT FROM old_distributor THEN 'distributor_id' END,
       CASE WHEN m.product_id IS DISTINCT FROM old_product THEN 'product_id' END], lambda x: x IS NOT NULL) AS repairs,
       m.product_id, m.distributor_id, CAST(m.discount_pct AS DECIMAL(9,4)) AS discount_pct
FROM m JOIN sku_master s ON s.product_id = m.product_id JOIN channel_partners p ON p.distributor_id = m.distributor_id
WHERE m.discount_pct >= 0 AND m.discount_pct < 1""")
