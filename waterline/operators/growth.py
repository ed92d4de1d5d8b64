"""Why a family's revenue changed, and what volume to expect next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waterline.functions.lookup import effective_dated, first_covering, month_key
from waterline.functions.numeric import fraction
from waterline.operators.fact import factor_candidates
from waterline.operators.reports import all_rows, previous_period, quarter_index
from waterline.operators.star_sql import with_star
from waterline.schemas import MONEY
from waterline.session import reliable_checkpoint


def _at_earlier_price(prev_net: str, prev_units: str, units: str) -> Column:
    """Revenue of ``units`` at the price per unit of the period before, as an exact decimal."""
    net, before, now = (F.col(c).cast(DecimalType(*t)) for c, t in
                        ((prev_net, (17, 2)), (prev_units, (14, 0)), (units, (14, 0))))
    return F.try_divide(net * now, before)


def revenue_change_bridge(fact: DataFrame) -> DataFrame:
    """Split each family's revenue change on the quarter before into volume, price and product mix.

    Volume is the change in units at the family's earlier average price; price is the
    change of each product's own price on its present units; mix is what remains, so
    the three always add up.
    """
    sold = fact.groupBy("family", "product_id", "year", "quarter").agg(
        F.sum("net_revenue").alias("net"), F.sum("total_lenses").alias("units"))
    sold = sold.withColumn("qi", quarter_index(F.col("year"), F.col("quarter")))
    sold = sold.select("*", previous_period("net", "qi", "family", "product_id").alias("prev_net"),
                       previous_period("units", "qi", "family", "product_id").alias("prev_units"))
    own_price = F.when(F.col("prev_units").isNotNull(),
                       F.col("net") - _at_earlier_price("prev_net", "prev_units", "units"))
    families = sold.groupBy("family", "year", "quarter", "qi").agg(
        F.sum("net").alias("revenue"), F.sum("units").alias("units"), F.sum(own_price).alias("price"))
    families = families.select("*", previous_period("revenue", "qi", "family").alias("prev_revenue"),
                               previous_period("units", "qi", "family").alias("prev_units"))
    volume = _at_earlier_price("prev_revenue", "prev_units", "units") - F.col("prev_revenue")
    parts = families.where(F.col("prev_revenue").isNotNull()).select(
        "family", "year", "quarter", F.col("prev_revenue").cast(MONEY), F.col("revenue").cast(MONEY),
        (F.col("revenue") - F.col("prev_revenue")).cast(MONEY).alias("change"),
        F.round(volume, 2).cast(MONEY).alias("volume_effect"),
        F.round(F.coalesce("price", F.lit(0)), 2).cast(MONEY).alias("price_effect"))
    return parts.withColumn("mix_effect",
                            (F.col("change") - F.col("volume_effect") - F.col("price_effect")).cast(MONEY))


def family_volume_forecast(fact: DataFrame, held_back: int = 3, ahead: int = 3, season: int = 12,
                           recent: int = 6) -> DataFrame:
    """Monthly lens volume per family for the coming months, and for the latest months as if not yet seen.

    All families together repeat the volume of a ``season`` earlier, grown as the ``recent``
    months grew on theirs; each family takes its share of the last season.  While the
    history is too short for that, the total is the mean of the months there are, up to ``held_back``.
    A family without earlier sales gets 0.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    monthly = fact.groupBy("family", month.alias("m")).agg(F.sum("total_lenses").alias("volume"))
    monthly = monthly.select("*", F.min("m").over(all_rows()).alias("first"), F.max("m").over(all_rows()).alias("last"))
    grid = monthly.groupBy("family", "first", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "volume"))).alias("sold"))
    grid = grid.select("*", F.explode(F.sequence("first", "last")).alias("m"))
    grid = grid.withColumn("volume", F.coalesce(F.try_element_at("sold", F.col("m")), F.lit(0)))
    grid = grid.withColumn("total", F.sum("volume").over(Window.partitionBy("m")))
    families = grid.groupBy("family", "first", "last").agg(
        F.collect_list(F.struct("m", "volume", "total")).alias("history"))
    rows = families.select("*", F.explode(F.sequence(F.col("last") - (held_back - 1), F.col("last") + ahead)).alias("t"))
    rows = rows.withColumn("known", F.when(F.col("t") <= F.col("last"), F.col("last") - held_back).otherwise(F.col("last")))

    def total(field: str, start: Column, end: Column) -> Column:
        months = F.filter("history", lambda x: x["m"].between(start, end))
        return F.aggregate(months, F.lit(0.0), lambda s, x: s + x[field])

    known = F.col("known")
    growth = F.try_divide(total("total", known - (recent - 1), known),
                          total("total", known - (season + recent - 1), known - season))
    seasonal = total("total", F.col("t") - season, F.col("t") - season) * growth
    few = F.least(F.lit(held_back), known - F.col("first") + 1)
    level = F.try_divide(total("total", known - (held_back - 1), known), few)
    long_enough = known - (season + recent - 1) >= F.col("first")
    share = F.try_divide(total("volume", known - (season - 1), known), total("total", known - (season - 1), known))
    forecast = share * F.when(long_enough, F.coalesce(seasonal, level)).otherwise(level)
    seen = F.col("t") <= F.col("last")
    return rows.select("family", F.floor(F.col("t") / 12).cast("int").alias("year"),
                       (F.pmod("t", F.lit(12)) + 1).cast("int").alias("month"), seen.alias("held_back"),
                       F.when(seen, total("volume", F.col("t"), F.col("t"))).cast("long").alias("actual_volume"),
                       F.coalesce(forecast, F.lit(0.0)).alias("forecast_volume"))


def list_price_changes(factors: DataFrame) -> DataFrame:
    """(change_date, list_change, next_change): each day on which the list-price factor differs from the day before."""
    edges = factors.select(F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("change_date")).distinct()
    days = edges.select("change_date", F.explode(F.array(F.date_sub("change_date", 1), "change_date")).alias("day"))
    known = days.join(factor_candidates(factors), month_key(F.col("day")) == F.col("_month"), "left")
    known = known.withColumn("factor", F.coalesce(first_covering(F.col("candidates"), F.col("day"))["factor"].cast("double"), F.lit(1.0)))
    sides = known.groupBy("change_date").agg(F.min_by("factor", "day").alias("old"), F.max_by("factor", "day").alias("new"))
    order = Window.orderBy("change_date")
    return sides.where("old != new").select(
        "change_date", (fraction("new", "old") - 1).alias("list_change"), F.lag("change_date").over(order).alias("previous_change"),
        F.lead("change_date").over(order).alias("next_change"))


def price_change_passthrough(fact: DataFrame, factors: DataFrame, base_days: int = 90, period_days: int = 30,
                             full: float = 0.9) -> DataFrame:
    """How much of each list-price change reached net prices per tier, in periods of ``period_days`` since the change.

    The products a tier bought in the ``base_days`` before the change are priced at what they then cost.
    ``full_after_days`` tells when the pass-through first reached ``full``.
    """
    daily = reliable_checkpoint(fact.groupBy("transaction_date", "distributor_tier", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net"), F.sum("total_lenses").alias("lenses")))
    last_day = daily.agg(F.max("transaction_date")).scalar()
    spans = list_price_changes(factors).select(
        "change_date", "list_change", F.greatest(F.date_sub("change_date", base_days), "previous_change").alias("first_day"),
        F.coalesce(F.date_sub("next_change", 1), F.greatest(last_day, "change_date")).alias("last_day"))
    by_month = effective_dated(spans, keys=[], start="first_day", end="last_day", payload=["change_date", "list_change"])
    day = F.col("transaction_date")
    sold = daily.join(by_month, month_key(day) == F.col("_month")).select(
        "*", F.explode(F.filter("candidates", lambda c: day.between(c["_from"], c["_to"]))).alias("change"))
    since = F.datediff(day, F.col("change.change_date"))
    period = F.when(since >= 0, F.floor(since / period_days) + 1).otherwise(0).cast("int")
    sold = sold.groupBy("change.change_date", "change.list_change", "distributor_tier", "product_id", period.alias("period")).agg(
        *[F.sum(c).alias(c) for c in ("lines", "net", "lenses")])
    product = Window.partitionBy("change_date", "distributor_tier", "product_id")
    before = F.col("period") == 0
    sold = sold.select("*", fraction(F.sum(F.when(before, F.col("net"))).over(product),
                                     F.sum(F.when(before, F.col("lenses"))).over(product)).alias("base_price"))
    periods = sold.where(~before & F.col("base_price").isNotNull()).groupBy(
        "change_date", "distributor_tier", "period", "list_change").agg(
        F.sum("lines").alias("lines"), (fraction(F.sum("net"), F.sum(F.col("lenses") * F.col("base_price"))) - 1).alias("net_change"))
    passed = periods.withColumn("passthrough", fraction("net_change", "list_change"))
    reached = F.min(F.when(F.col("passthrough") >= full, F.col("period"))).over(Window.partitionBy("change_date", "distributor_tier"))
    return passed.select("change_date", "distributor_tier", "period", "lines", "list_change", "net_change", "passthrough",
                         ((reached - 1) * period_days).cast("int").alias("full_after_days"))


# SQL statements of the bridge and the pass-through, for checking on a second engine ------------------------

REVENUE_CHANGE_BRIDGE_SQL = with_star(""", p AS (
    SELECT family, product_id, year, quarter, year * 4 + quarter AS qi, sum(net_revenue) AS net, sum(total_lenses) AS units
    FROM fact GROUP BY ALL),
fam AS (SELECT family, year, quarter, qi, sum(net) AS net, sum(units) AS units FROM p GROUP BY ALL),
price AS (SELECT n.family, n.qi, sum((CAST(n.net AS DOUBLE) / n.units - CAST(o.net AS DOUBLE) / o.units) * n.units) AS effect
          FROM p n JOIN p o ON o.family = n.family AND o.product_id = n.product_id AND o.qi = n.qi - 1 GROUP BY ALL),
b AS (SELECT n.family, n.year, n.quarter, o.net AS prev_revenue, n.net AS revenue, n.net - o.net AS change,
             round(CAST((n.units - o.units) * CAST(o.net AS DOUBLE) / o.units AS DECIMAL(38,6)), 2) AS volume_effect,
             round(CAST(coalesce(e.effect, 0) AS DECIMAL(38,6)), 2) AS price_effect
      FROM fam n JOIN fam o ON o.family = n.family AND o.qi = n.qi - 1
      LEFT JOIN price e ON e.family = n.family AND e.qi = n.qi)
SELECT *, change - volume_effect - price_effect AS mix_effect FROM b""")


PRICE_CHANGE_PASSTHROUGH_SQL = with_star(""", days AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2032-01-01', INTERVAL 1 DAY))::DATE AS day),
daily AS (SELECT day, coalesce((SELECT CAST(arg_max(factor, (valid_from, factor_id)) AS DOUBLE) FROM price_factors
                                WHERE day BETWEEN valid_from AND valid_to), 1) AS factor FROM days),
steps AS (SELECT day, factor / lag(factor) OVER (ORDER BY day) - 1 AS list_change FROM daily),
changes AS (SELECT day AS change_date, list_change, lag(day) OVER (ORDER BY day) AS before, lead(day) OVER (ORDER BY day) AS after
            FROM steps WHERE list_change <> 0),
base AS (SELECT c.change_date, f.distributor_tier, f.product_id, CAST(sum(net_revenue) AS DOUBLE) / sum(total_lenses) AS price
         FROM changes c JOIN fact f ON f.transaction_date >= greatest(c.change_date - 90, coalesce(c.before, DATE '1900-01-01'))
                                   AND f.transaction_date < c.change_date GROUP BY ALL),
p AS (SELECT c.change_date, f.distributor_tier, CAST((f.transaction_date - c.change_date) // 30 + 1 AS INTEGER) AS period,
             count(*) AS lines, any_value(c.list_change) AS list_change,
             CAST(sum(f.net_revenue) AS DOUBLE) / sum(f.total_lenses * b.price) - 1 AS net_change
      FROM changes c JOIN fact f ON f.transaction_date >= c.change_date AND f.transaction_date < coalesce(c.after, DATE '9999-01-01')
      JOIN base b ON b.change_date = c.change_date AND b.distributor_tier = f.distributor_tier AND b.product_id = f.product_id
      GROUP BY ALL)
SELECT *, net_change / list_change AS passthrough,
       CAST((min(period) FILTER (WHERE net_change / list_change >= 0.9) OVER (PARTITION BY change_date, distributor_tier) - 1) * 30 AS INTEGER)
           AS full_after_days
FROM p""")
