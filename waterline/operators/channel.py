"""Distributors against their terms: contract volumes and price spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.numeric import dec, fraction
from waterline.functions.text import trim_space
from waterline.operators.findings import contracts_in_force
from waterline.operators.reports import all_rows
from waterline.operators.star_sql import with_star
from waterline.schemas import MONEY, PRICE
from waterline.session import reliable_checkpoint

VOLUME_UNITS = ["lenses", "boxes"]


def contract_years(contracts: DataFrame) -> DataFrame:
    """One row per contract and year of its term; a contract that ends before it starts has none."""
    nth = F.explode(F.sequence(F.lit(0), F.year("end_date") - F.year("start_date")))
    years = contracts.where("end_date >= start_date").select("*", nth.alias("_k"))
    years = years.withColumn("year_start", F.add_months("start_date", F.col("_k") * 12))
    next_start = F.add_months("start_date", F.col("_k") * 12 + 12)
    return years.where("year_start <= end_date").select(
        "contract_id", (F.col("_k") + 1).cast("int").alias("contract_year"), "distributor_id", "year_start",
        F.least(F.date_sub(next_start, 1), F.col("end_date")).alias("year_end"),
        F.col("annual_volume_commitment").alias("commitment"))


def contract_volume_attainment(fact: DataFrame, contracts: DataFrame, units: DataFrame) -> DataFrame:
    """Volume bought in each contract year against the annual commitment, in the commitment's unit.

    A line counts for the contract in force on its date.  The commitment is never
    prorated; ``complete`` tells whether the fact spans the whole year.
    """
    daily = reliable_checkpoint(fact.groupBy("distributor_id", "transaction_date").agg(
        F.sum("total_lenses").alias("lenses"), F.sum("quantity_boxes").alias("boxes")))
    first, last = daily.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    bought = contracts_in_force(daily, contracts, "transaction_date").select(
        F.col("_contract.contract_id").alias("contract_id"), "transaction_date", "lenses", "boxes")
    years = contract_years(contracts)
    in_year = years.select("contract_id", "contract_year", "year_start", "year_end").join(bought, "contract_id").where(
        F.col("transaction_date").between(F.col("year_start"), F.col("year_end")))
    volumes = in_year.groupBy("contract_id", "contract_year").agg(
        F.sum("lenses").alias("lenses"), F.sum("boxes").alias("boxes"))
    unit = F.lower(trim_space(F.col("volume_unit")))
    j = (years.join(volumes, ["contract_id", "contract_year"], "left").fillna(0, ["lenses", "boxes"])
         .join(units.select("contract_id", F.when(unit.isin(VOLUME_UNITS), unit).alias("volume_unit")), "contract_id",
               "left"))
    complete = (F.col("year_start") >= F.lit(first)) & (F.col("year_end") <= F.lit(last))
    volume = F.when(F.col("volume_unit") == "lenses", F.col("lenses")).when(F.col("volume_unit") == "boxes",
                                                                            F.col("boxes"))
    return j.select("contract_id", "contract_year", "distributor_id", "year_start", "year_end",
                    F.coalesce(complete, F.lit(False)).alias("complete"), "lenses", "boxes",
                    F.sum("lenses").over(Window.partitionBy("contract_id")).alias("term_lenses"), "volume_unit",
                    "commitment", F.when(F.col("commitment") > 0, fraction(volume, "commitment")).alias("attainment"))


def distributor_price_dispersion(priced: DataFrame) -> DataFrame:
    """Quartiles of net price per lens for each distributor and family, beside the prices its tier's band allows.

    Quartiles are prices that occur: the smallest that the given share of lines does not exceed.
    """
    def at(share: str):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY net_price_per_lens)").cast(PRICE)

    banded = F.col("band_low").isNotNull()
    outside = (F.col("discount_pct") < F.col("band_low")) | (F.col("discount_pct") > F.col("band_high"))
    lowest = F.min(F.col("list_price_per_lens") * (dec("1") - F.col("band_high")))
    highest = F.max(F.col("list_price_per_lens") * (dec("1") - F.col("band_low")))
    return priced.groupBy("distributor_id", "family").agg(
        F.count(F.lit(1)).alias("lines"), F.min("net_price_per_lens").alias("min_price"), at("0.25").alias("q1"),
        at("0.5").alias("median"), at("0.75").alias("q3"), F.max("net_price_per_lens").alias("max_price"),
        F.round(lowest, 4).cast(PRICE).alias("band_min_price"),
        F.round(highest, 4).cast(PRICE).alias("band_max_price"),
        F.sum(F.when(banded, outside.cast("long"))).alias("outside_lines"))


def distributor_mix_gaps(fact: DataFrame) -> DataFrame:
    """Each distributor's revenue per family and year beside what it would be with the mix of the rest of its tier."""
    sold = fact.groupBy("year", "distributor_tier", "distributor_id", "family").agg(F.sum("net_revenue").alias("revenue"))
    tier = Window.partitionBy("year", "distributor_tier")
    own = sold.groupBy("year", "distributor_tier", "distributor_id").agg(F.sum("revenue").alias("own"))
    own = own.withColumn("all", F.sum("own").over(tier))
    families = sold.groupBy("year", "distributor_tier", "family").agg(F.sum("revenue").alias("in_tier"))
    j = own.join(families, ["year", "distributor_tier"]).join(
        sold, ["year", "distributor_tier", "distributor_id", "family"], "left").fillna(0, ["revenue"])
    peers = fraction(F.col("in_tier") - F.col("revenue"), F.col("all") - F.col("own"))
    expected = peers * F.col("own").cast("double")
    return j.select("year", "distributor_id", "family", F.col("revenue").cast(MONEY), fraction("revenue", "own").alias("own_share"),
                    peers.alias("peer_share"), expected.alias("expected_revenue"),
                    (expected - F.col("revenue").cast("double")).alias("gap"))


def distributor_lapse_risk(fact: DataFrame, ahead: int = 90, learned_spans: int = 4, weight: int = 5) -> DataFrame:
    """The chance that a distributor orders nothing of a family in the next ``ahead`` days, and what it was before the last.

    Pairs are alike if they had about as many order days in the last ``ahead`` days and in the last year.  The
    chance is the share of alike pairs that lapsed in the ``learned_spans`` spans before, drawn towards
    the share of all pairs as if ``weight`` more had been seen.  Without earlier spans it is one half.  If the
    span a year before brought more order days than the learned ones, the chance falls as for random arrivals.
    """
    days = fact.groupBy("distributor_id", "family", "transaction_date").agg(F.sum("net_revenue").alias("net"))
    last_day = F.max("transaction_date").over(all_rows())
    days = days.groupBy("distributor_id", "family").agg(
        F.collect_list(F.struct("transaction_date", "net")).alias("days"), F.max("transaction_date").alias("transaction_date"),
        F.min("transaction_date").alias("first_order")).select(
        "*", last_day.alias("last_day"), F.min("first_order").over(all_rows()).alias("first_day"))

    def ordered(start, end):
        return F.filter("days", lambda d: (d["transaction_date"] > start) & (d["transaction_date"] <= end))

    spans = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), F.floor(F.datediff("last_day", "first_day") / ahead).cast("int"))))
    cuts = days.select("*", spans.alias("span")).withColumn("cut", F.date_sub("last_day", F.col("span") * ahead))
    cuts = cuts.where("first_order <= cut")
    recent, year = (F.size(ordered(F.date_sub("cut", n), F.col("cut"))) for n in (ahead, 365))
    alike = F.struct(F.least(recent, F.lit(6)).alias("recent"), F.least(F.floor(F.log2(year + 1)), F.lit(7)).alias("year"))
    cuts = cuts.select("distributor_id", "family", "span", alike.alias("alike"), recent.alias("before"),
                       F.size(ordered(F.col("cut"), F.date_add("cut", ahead))).alias("after")).withColumn("lapsed", F.col("after") == 0)
    learned = cuts.where("span > 0").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("for_span")).where(
        F.col("span").between(F.col("for_span") + 1, F.col("for_span") + learned_spans))
    rates = learned.groupBy("for_span", "alike").agg(F.count("*").alias("n"), F.count_if("lapsed").alias("gone"))
    growth = fraction(F.sum("after"), F.sum("before"))
    a_year = F.col("span") == F.col("for_span") + round(365 / ahead)
    season = fraction(F.sum(F.when(a_year, F.col("after"))), F.sum(F.when(a_year, F.col("before"))))
    overall = learned.groupBy("for_span").agg(F.avg(F.col("lapsed").cast("int")).alias("overall"),
                                              F.coalesce(fraction(season, growth), F.lit(1.0)).alias("busier"))
    asked = cuts.where("span <= 1").withColumnRenamed("span", "for_span").join(rates, ["for_span", "alike"], "left").join(
        overall, "for_span", "left").withColumn("overall", F.coalesce("overall", F.lit(0.5)))
    seen, gone = (F.coalesce(c, F.lit(0)) for c in ("n", "gone"))
    chance = asked.withColumn("chance", F.pow((gone + weight * F.col("overall")) / (seen + weight), F.coalesce("busier", F.lit(1.0))))
    now, past = F.col("for_span") == 0, F.col("for_span") == 1
    chances = chance.groupBy("distributor_id", "family").agg(
        F.max(F.when(now, F.col("chance"))).alias("lapse_probability"), F.max(F.when(past, F.col("lapsed"))).alias("lapsed"),
        F.max(F.when(past, F.col("chance"))).alias("past_probability"))
    revenue = F.aggregate(ordered(F.date_sub("last_day", 365), F.col("last_day")), F.lit(0).cast("decimal(28,2)"),
                          lambda total, d: (total + d["net"]).cast("decimal(28,2)"))
    return days.select("distributor_id", "family", F.col("transaction_date").alias("last_order"), revenue.cast(MONEY).alias("revenue")) \
        .join(chances, ["distributor_id", "family"]).select("distributor_id", "family", "last_order", "revenue", "lapse_probability",
                                                            "lapsed", "past_probability")


# SQL statement of each result above, for checking on a second engine ----------------

CONTRACT_VOLUME_ATTAINMENT_SQL = with_star(""", cy AS (
    SELECT c.*, k + 1 AS contract_year, CAST(start_date + to_years(CAST(k AS INTEGER)) AS DATE) AS year_start,
           least(CAST(start_date + to_years(CAST(k + 1 AS INTEGER)) AS DATE) - 1, end_date) AS year_end
    FROM partner_contracts c, range(0, 60) AS r(k)
    WHERE end_date >= start_date AND CAST(start_date + to_years(CAST(k AS INTEGER)) AS DATE) <= end_date),
placed AS (
    SELECT f.transaction_id, f.transaction_date, f.total_lenses, f.quantity_boxes, c.contract_id
    FROM fact f JOIN partner_contracts c
      ON c.distributor_id = f.distributor_id AND f.transaction_date BETWEEN c.start_date AND c.end_date
    QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY c.start_date DESC, c.contract_id DESC) = 1),
v AS (SELECT y.contract_id, y.contract_year, CAST(coalesce(sum(p.total_lenses), 0) AS BIGINT) AS lenses,
             CAST(coalesce(sum(p.quantity_boxes), 0) AS BIGINT) AS boxes
      FROM cy y LEFT JOIN placed p ON p.contract_id = y.contract_id AND p.transaction_date BETWEEN y.year_start AND y.year_end
      GROUP BY ALL),
u AS (SELECT contract_id, CASE WHEN lower(trim(volume_unit, E' \\t\\n\\r')) IN ('lenses', 'boxes') THEN lower(trim(volume_unit, E' \\t\\n\\r')) END AS volume_unit
      FROM commitment_units)
SELECT y.contract_id, CAST(y.contract_year AS INTEGER) AS contract_year, y.distributor_id, y.year_start, y.year_end,
       coalesce(y.year_start >= (SELECT min(transaction_date) FROM fact) AND y.year_end <= (SELECT max(transaction_date) FROM fact), false) AS complete,
       v.lenses, v.boxes, CAST(sum(v.lenses) OVER (PARTITION BY y.contract_id) AS BIGINT) AS term_lenses, u.volume_unit,
       y.annual_volume_commitment AS commitment,
       CASE WHEN y.annual_volume_commitment > 0 THEN
            CASE u.volume_unit WHEN 'lenses' THEN v.lenses WHEN 'boxes' THEN v.boxes END / y.annual_volume_commitment END AS attainment
FROM cy y JOIN v USING (contract_id, contract_year) LEFT JOIN u ON u.contract_id = y.contract_id""")

DISTRIBUTOR_PRICE_DISPERSION_SQL = with_star(""", band(distributor_tier, low, high) AS (
    VALUES ('Tier 1', 0.13, 0.18), ('Tier 2', 0.10, 0.15), ('Tier 3', 0.08, 0.12)),
r AS (SELECT f.*, b.low, b.high, cume_dist() OVER (PARTITION BY f.distributor_id, f.family ORDER BY f.net_price_per_lens) AS cd
      FROM fact f LEFT JOIN band b ON b.distributor_tier = f.distributor_tier)
SELECT distributor_id, family, count(*) AS lines, min(net_price_per_lens) AS min_price,
       min(net_price_per_lens) FILTER (WHERE cd >= 0.25) AS q1, min(net_price_per_lens) FILTER (WHERE cd >= 0.5) AS median,
       min(net_price_per_lens) FILTER (WHERE cd >= 0.75) AS q3, max(net_price_per_lens) AS max_price,
       round(min(list_price_per_lens * (1 - high)), 4) AS band_min_price, round(max(list_price_per_lens * (1 - low)), 4) AS band_max_price,
       CASE WHEN count(low) > 0 THEN count(*) FILTER (WHERE discount_pct < low OR discount_pct > high) END AS outside_lines
FROM r GROUP BY distributor_id, family""")

DISTRIBUTOR_MIX_GAPS_SQL = with_star(""", s AS (SELECT year, distributor_tier AS tier, distributor_id, family, sum(net_revenue) AS revenue
                                FROM fact GROUP BY ALL),
d AS (SELECT year, tier, distributor_id, sum(revenue) AS own FROM s GROUP BY ALL),
f AS (SELECT year, tier, family, sum(revenue) AS in_tier FROM s GROUP BY ALL),
t AS (SELECT year, tier, sum(revenue) AS total FROM s GROUP BY ALL),
j AS (SELECT d.year, d.distributor_id, f.family, coalesce(s.revenue, 0) AS revenue, CAST(d.own AS DOUBLE) AS own,
             CAST(f.in_tier - coalesce(s.revenue, 0) AS DOUBLE) / nullif(CAST(t.total - d.own AS DOUBLE), 0) AS peer_share
      FROM d JOIN f USING (year, tier) JOIN t USING (year, tier) LEFT JOIN s USING (year, tier, distributor_id, family))
SELECT year, distributor_id, family, revenue, CAST(revenue AS DOUBLE) / nullif(own, 0) AS own_share, peer_share,
       peer_share * own AS expected_revenue, peer_share * own - CAST(revenue AS DOUBLE) AS gap FROM j""")
