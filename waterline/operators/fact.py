"""Building the priced, promotion-attributed fact table.

The plan is one shuffle of the raw feed (version resolution, see
``operators.lines``) followed by map-side work: the masters are small enough
for Spark to broadcast them, and the two effective-dated
lookups (list-price factors and rebate campaigns) are equi-joins on
(key, month) to pre-grouped candidate arrays, filtered per line.

Pricing is exact: list price, factor, discount and cost are DECIMAL, every
product is computed at full scale and each stored column is rounded half away
from zero from those exact values, never from another rounded column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from waterline.functions.lookup import effective_dated, first_covering, month_key
from waterline.functions.numeric import dec
from waterline.functions.rules import month_abbreviation
from waterline.functions.text import parse_list_text
from waterline.operators.lines import current_versions, line_validation_quarantine, with_rejection_reason
from waterline.schemas import FACT_COLUMNS, MONEY, PRICE, RATE
from waterline.sources.tables import Masters
from waterline.operators.star_sql import with_star

# Discount band per distributor tier, inclusive (policy).
TIER_DISCOUNT_BANDS = {"Tier 1": ("0.13", "0.18"), "Tier 2": ("0.10", "0.15"), "Tier 3": ("0.08", "0.12")}

# Expected share of eligible lines that redeem, by campaign type; other types use the default.
REDEMPTION_RATES = {"New Fit": "0.45", "Repurchase": "0.52", "Annual": "0.40", "Switch": "0.35"}
DEFAULT_REDEMPTION_RATE = "0.30"

# Lenses per box: daily lenses ship 90 to a box, every other replacement cycle 6.
DAILY_REPLACEMENT = "Daily"
DAILY_LENSES_PER_BOX = 90
OTHER_LENSES_PER_BOX = 6


def program_families(programs: DataFrame) -> DataFrame:
    """One row per (promo_id, position, family) from the exported family-list text."""
    return (programs.select("promo_id", F.posexplode(parse_list_text(F.col("eligible_families")))
                            .alias("pos", "family"))
            .select("promo_id", (F.col("pos") + 1).cast(IntegerType()).alias("position"), "family"))


def typed_programs(programs: DataFrame) -> DataFrame:
    """The campaign master with its family list parsed into an array."""
    return programs.withColumn("eligible_families", parse_list_text(F.col("eligible_families")))


def promotion_candidates(programs: DataFrame) -> DataFrame:
    """Campaigns per (family, month), in priority order (then promo_id)."""
    per_family = typed_programs(programs).withColumn("family", F.explode("eligible_families"))
    return effective_dated(per_family, keys=["family"], start="start_date", end="end_date",
                           payload=["priority", "promo_id", "reward_amount", "promo_type"], ascending=True)


def factor_candidates(factors: DataFrame) -> DataFrame:
    """List-price factors per month, latest valid_from (then greatest factor_id) first."""
    return effective_dated(factors, keys=[], start="valid_from", end="valid_to",
                           payload=["valid_from", "factor_id", "factor"], ascending=False)


@dataclass(frozen=True)
class PricingMasters:
    """Masters shaped for joins against the lines."""

    skus: DataFrame
    partners: DataFrame
    factors: DataFrame
    promotions: DataFrame


def prepare_masters(masters: Masters) -> PricingMasters:
    """Shape the masters for the line joins."""
    factors = factor_candidates(masters.price_factors).withColumnsRenamed(
        {"_month": "_f_month", "candidates": "_factors"})
    promotions = promotion_candidates(masters.rebate_programs).withColumnsRenamed(
        {"family": "_p_family", "_month": "_p_month", "candidates": "_promos"})
    return PricingMasters(masters.sku_master, masters.channel_partners, factors, promotions)


def checked_lines(lines: DataFrame, pm: PricingMasters) -> DataFrame:
    """Current versions with master attributes and a rejection ``reason`` (NULL if valid)."""
    return with_rejection_reason(current_versions(lines), pm.skus, pm.partners)


def _band(tier: Column, which: int) -> Column:
    expr = None
    for name, bounds in TIER_DISCOUNT_BANDS.items():
        value = dec(bounds[which]).cast(RATE)
        expr = F.when(tier == name, value) if expr is None else expr.when(tier == name, value)
    return expr


def _redemption_rate(promo_type: Column) -> Column:
    expr = None
    for name, rate in REDEMPTION_RATES.items():
        expr = F.when(promo_type == name, dec(rate)) if expr is None else expr.when(promo_type == name, dec(rate))
    return expr.otherwise(dec(DEFAULT_REDEMPTION_RATE))


def price_lines(valid: DataFrame, pm: PricingMasters) -> DataFrame:
    """Price valid, enriched lines: every fact column plus the intermediate columns.

    Expects the output of ``checked_lines`` filtered to valid lines.
    """
    d = F.col("discount_pct").try_cast(RATE)
    lines = (valid
             .withColumnRenamed("tier", "distributor_tier")
             .withColumnRenamed("sales_region", "region")
             .withColumn("base_list_price", F.col("list_price_per_lens"))
             .withColumn("_d", d)
             .withColumn("_month", month_key(F.col("transaction_date"))))

    # Effective-dated list-price factor.
    lines = lines.join(pm.factors, lines["_month"] == pm.factors["_f_month"], "left")
    fac = first_covering(F.col("_factors"), F.col("transaction_date"))
    lines = lines.withColumn("factor", F.coalesce(fac["factor"], dec("1.0000")).cast(RATE))

    # First covering campaign, by priority.
    lines = lines.join(pm.promotions, (lines["family"] == pm.promotions["_p_family"])
                       & (lines["_month"] == pm.promotions["_p_month"]), "left")
    lines = lines.withColumn("_promo", first_covering(F.col("_promos"), F.col("transaction_date")))

    lpb = F.when(F.col("replacement") == DAILY_REPLACEMENT, F.lit(DAILY_LENSES_PER_BOX)) \
        .otherwise(F.lit(OTHER_LENSES_PER_BOX))
    units = F.col("quantity_boxes") * F.col("lenses_per_box")
    lines = lines.withColumn("lenses_per_box", lpb.cast(IntegerType())) \
        .withColumn("total_lenses", units.cast(IntegerType()))

    # Exact values.  Casts keep every product within 38 digits without losing scale.
    u = F.col("total_lenses").cast(DecimalType(10, 0))
    exact_list = (F.col("base_list_price") * F.col("factor")).cast(DecimalType(20, 8))
    exact_net_price = (exact_list * (dec("1") - F.col("_d"))).cast(DecimalType(24, 12))
    lines = lines.withColumn("_list", exact_list).withColumn("_net_price", exact_net_price)
    gross = F.col("_list") * u
    net = (F.col("_net_price") * u).cast(DecimalType(30, 12))
    cost = F.col("cogs_per_lens") * u
    margin = (net - cost).cast(DecimalType(30, 12))
    rate = F.when(net <= 0, dec("0")).otherwise(
        margin.cast(DecimalType(24, 12)) / net.cast(DecimalType(24, 12)))
    rate = F.when(F.col("cogs_per_lens").isNull(), F.lit(None)).otherwise(rate)

    promo = F.col("_promo")
    redeemed = F.coalesce(F.col("redeemed"), F.lit(False))
    paid = redeemed & promo.isNotNull()
    zero_money = dec("0.00").cast(MONEY)
    expected = F.when(promo.isNull(), zero_money).otherwise(
        F.round(promo["reward_amount"] * _redemption_rate(promo["promo_type"]), 2).cast(MONEY))

    return lines.select(
        "*",
        F.round(F.col("_list"), 4).cast(PRICE).alias("_list_rounded"),
        F.col("_d").alias("_discount"),
        F.round(F.col("_net_price"), 4).cast(PRICE).alias("net_price_per_lens"),
        F.round(gross, 2).cast(MONEY).alias("gross_revenue"),
        F.round(net, 2).cast(MONEY).alias("net_revenue"),
        F.round(cost, 2).cast(MONEY).alias("total_cogs"),
        F.round(margin, 2).cast(MONEY).alias("gross_margin"),
        F.round(rate, 4).cast(RATE).alias("margin_pct"),
        promo["promo_id"].alias("eligible_promo_id"),
        F.when(paid, promo["reward_amount"]).otherwise(zero_money).cast(MONEY).alias("rebate_amount"),
        F.when(paid, promo["promo_id"]).alias("rebate_promo_id"),
        expected.alias("expected_rebate"),
        redeemed.alias("redeemed_flag"),
        F.month("transaction_date").alias("month"),
        F.quarter("transaction_date").alias("quarter"),
        month_abbreviation(F.month("transaction_date")).alias("month_name"),
        F.year("transaction_date").alias("year"),
        _band(F.col("distributor_tier"), 0).alias("band_low"),
        _band(F.col("distributor_tier"), 1).alias("band_high"),
    ).drop("list_price_per_lens", "discount_pct") \
        .withColumnRenamed("_list_rounded", "list_price_per_lens") \
        .withColumnRenamed("_discount", "discount_pct")


def fact_from_priced(priced: DataFrame) -> DataFrame:
    return priced.select(*FACT_COLUMNS)


@dataclass(frozen=True)
class FactBuild:
    """The two outputs of one build: the fact and the quarantine of rejected lines."""

    priced: DataFrame
    fact: DataFrame
    quarantine: DataFrame


def build_fact(lines: DataFrame, masters: Masters) -> FactBuild:
    """Resolve, validate, enrich, price and attribute the raw order lines."""
    pm = prepare_masters(masters)
    checked = checked_lines(lines, pm)
    priced = price_lines(checked.where(F.col("reason").isNull()), pm)
    return FactBuild(priced=priced, fact=fact_from_priced(priced), quarantine=line_validation_quarantine(checked))


# Column selections for the individual steps of the build.

def enrich_lines(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "product_id", "product_name", "family", "lens_type", "replacement",
                         F.col("base_list_price").alias("list_price_per_lens"), "cogs_per_lens",
                         "distributor_id", "distributor_name", "distributor_tier", "region")


def adjust_list_price(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "transaction_date", "base_list_price", "factor", "list_price_per_lens")


def tier_discount_check(priced: DataFrame) -> DataFrame:
    d = F.col("discount_pct")
    check = (F.when(F.col("band_low").isNull(), F.lit(None))
             .when(d < F.col("band_low"), "below")
             .when(d > F.col("band_high"), "above")
             .otherwise("within"))
    return priced.select("transaction_id", "distributor_tier", "discount_pct", "band_low", "band_high",
                         check.alias("band_check"))


def price_waterfall(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "lenses_per_box", "total_lenses", "list_price_per_lens", "discount_pct",
                         "net_price_per_lens", "cogs_per_lens", "gross_revenue", "net_revenue", "total_cogs",
                         "gross_margin", "margin_pct")


def assign_promotion(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "family", "transaction_date", "eligible_promo_id")


def apply_rebates(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", F.col("redeemed_flag").alias("redeemed"), "eligible_promo_id",
                         "rebate_amount", "rebate_promo_id", "expected_rebate")


def add_calendar(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "transaction_date", "year", "quarter", "month", "month_name")


# SQL statement of each result above, for checking on a second engine ----------------

ENRICH_LINES_SQL = with_star("""SELECT transaction_id, product_id, product_name, family, lens_type, replacement,
       base_list_price AS list_price_per_lens, cogs_per_lens, distributor_id, distributor_name, distributor_tier, region
FROM valid""")

ADJUST_LIST_PRICE_SQL = with_star("""SELECT transaction_id, transaction_date, base_list_price, factor, list_price_per_lens FROM priced""")

TIER_DISCOUNT_CHECK_SQL = with_star("""SELECT transaction_id, distributor_tier, discount_pct_rounded AS discount_pct, band_low, band_high,
       CASE WHEN band_low IS NULL THEN NULL WHEN discount_pct_rounded < band_low THEN 'below'
            WHEN discount_pct_rounded > band_high THEN 'above' ELSE 'within' END AS band_check
FROM (SELECT *, CAST(CASE distributor_tier WHEN 'Tier 1' THEN 0.13 WHEN 'Tier 2' THEN 0.10 WHEN 'Tier 3' THEN 0.08 END AS DECIMAL(9,4)) AS band_low,
                CAST(CASE distributor_tier WHEN 'Tier 1' THEN 0.18 WHEN 'Tier 2' THEN 0.15 WHEN 'Tier 3' THEN 0.12 END AS DECIMAL(9,4)) AS band_high
      FROM priced)""")

PRICE_WATERFALL_SQL = with_star("""SELECT transaction_id, lenses_per_box, total_lenses, list_price_per_lens, discount_pct, net_price_per_lens,
       cogs_per_lens, gross_revenue, net_revenue, total_cogs, gross_margin, margin_pct FROM fact""")

ASSIGN_PROMOTION_SQL = with_star("""SELECT transaction_id, family, transaction_date, eligible_promo_id FROM fact""")

APPLY_REBATES_SQL = with_star("""SELECT transaction_id, redeemed_flag AS redeemed, eligible_promo_id, rebate_amount, rebate_promo_id, expected_rebate
FROM priced""")

ADD_CALENDAR_SQL = with_star("""SELECT transaction_id, transaction_date, year, quarter, month, month_name FROM fact""")

BUILD_STAR_SCHEMA_SQL = with_star("""SELECT * FROM fact""")

PARSE_PROGRAM_FAMILIES_SQL = with_star("""SELECT promo_id, position, family FROM program_families""")
