"""Declared schemas of the raw feed, the master tables and the fact.

Every read uses one of these; types are never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE = DecimalType(12, 4)
RATE = DecimalType(9, 4)
MONEY = DecimalType(18, 2)

TXN_LINES = _schema(
    ("transaction_id", StringType()),
    ("transaction_date", DateType()),
    ("loaded_at", TimestampType()),
    ("product_id", StringType()),
    ("distributor_id", StringType()),
    ("quantity_boxes", IntegerType()),
    ("discount_pct", DoubleType()),
    ("redeemed", BooleanType()),
    ("line_status", StringType()),
    ("source_system", StringType()),
    ("remarks", StringType()),
)

# Columns of an order line other than its id and load time: the payload that
# distinguishes one delivered version from another.
LINE_PAYLOAD = [f.name for f in TXN_LINES.fields if f.name not in ("transaction_id", "loaded_at")]

SKU_MASTER = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("family", StringType()),
    ("lens_type", StringType()),
    ("replacement", StringType()),
    ("list_price_per_lens", PRICE),
    ("cogs_per_lens", PRICE),
    ("launched_on", DateType()),
)

CHANNEL_PARTNERS = _schema(
    ("distributor_id", StringType()),
    ("distributor_name", StringType()),
    ("tier", StringType()),
    ("sales_region", StringType()),
    ("buying_group", StringType()),
    ("onboarded_on", DateType()),
)

REBATE_PROGRAMS = _schema(
    ("promo_id", StringType()),
    ("promo_name", StringType()),
    ("eligible_families", StringType()),
    ("promo_type", StringType()),
    ("reward_amount", MONEY),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("priority", IntegerType()),
)

# The campaign master once its family-list text is parsed.
REBATE_PROGRAMS_TYPED = _schema(
    ("promo_id", StringType()),
    ("promo_name", StringType()),
    ("eligible_families", ArrayType(StringType())),
    ("promo_type", StringType()),
    ("reward_amount", MONEY),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("priority", IntegerType()),
)

PARTNER_CONTRACTS = _schema(
    ("contract_id", StringType()),
    ("distributor_id", StringType()),
    ("distributor_name", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("status", StringType()),
    ("contracted_discount", RATE),
    ("annual_volume_commitment", LongType()),
)

RIVAL_PRICES = _schema(
    ("rival_product", StringType()),
    ("manufacturer", StringType()),
    ("lens_type", StringType()),
    ("replacement", StringType()),
    ("est_wholesale_price", PRICE),
    ("captured_on", DateType()),
)

PRICE_FACTORS = _schema(
    ("factor_id", StringType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("factor", RATE),
)

COMMITMENT_UNITS = _schema(
    ("contract_id", StringType()),
    ("volume_unit", StringType()),
)

MASTER_SCHEMAS = {
    "sku_master": SKU_MASTER,
    "channel_partners": CHANNEL_PARTNERS,
    "rebate_programs": REBATE_PROGRAMS,
    "partner_contracts": PARTNER_CONTRACTS,
    "rival_prices": RIVAL_PRICES,
    "price_factors": PRICE_FACTORS,
}

TABLE_SCHEMAS = {"txn_lines": TXN_LINES, "commitment_units": COMMITMENT_UNITS, **MASTER_SCHEMAS}

FACT = _schema(
    ("transaction_id", StringType()),
    ("transaction_date", DateType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("family", StringType()),
    ("lens_type", StringType()),
    ("replacement", StringType()),
    ("distributor_id", StringType()),
    ("distributor_name", StringType()),
    ("distributor_tier", StringType()),
    ("region", StringType()),
    ("quantity_boxes", IntegerType()),
    ("lenses_per_box", IntegerType()),
    ("total_lenses", IntegerType()),
    ("list_price_per_lens", PRICE),
    ("discount_pct", RATE),
    ("net_price_per_lens", PRICE),
    ("cogs_per_lens", PRICE),
    ("gross_revenue", MONEY),
    ("net_revenue", MONEY),
    ("total_cogs", MONEY),
    ("gross_margin", MONEY),
    ("margin_pct", RATE),
    ("rebate_amount", MONEY),
    ("rebate_promo_id", StringType()),
    ("month", IntegerType()),
    ("quarter", IntegerType()),
    ("month_name", StringType()),
    ("year", IntegerType()),
    ("eligible_promo_id", StringType()),
    ("expected_rebate", MONEY),
)

FACT_COLUMNS = FACT.fieldNames()

def _records(*fields: tuple) -> ArrayType:
    return ArrayType(_schema(*fields))


_S, _L, _D = StringType(), LongType(), DoubleType()

# The dashboard feed: one document with seven ordered sections of records.
FEED = _schema(
    ("quarterly", _records(("q", _S), ("r", _L), ("rb", _L), ("a", _D), ("y", IntegerType()), ("n", _L),
                           ("u", _L))),
    ("monthly", _records(("m", _S), ("a", _D))),
    ("products", _records(("n", _S), ("t", _S), ("rp", _S), ("lp", _D), ("np", _D), ("d", _D), ("mg", _D),
                          ("cp", _D), ("rv", _L), ("ps", _S))),
    ("promos", _records(("n", _S), ("t", _S), ("rw", _L), ("rd", _L), ("sp", _L), ("ir", _L), ("rt", _L),
                        ("roi", _D), ("s", _S))),
    ("distributors", _records(("n", _S), ("ti", _S), ("sh", _D), ("ix", _L), ("dc", _D), ("mg", _D), ("gr", _S),
                              ("ct", _S), ("rn", _S), ("rk", _S), ("rc", _S))),
    ("insights", _records(("i", _S), ("bg", _S), ("fg", _S), ("t", _S), ("d", _S))),
    ("recommendations", _records(("t", _S), ("a", _S), ("im", _S), ("c", _S), ("d", _S),
                                 ("e", ArrayType(StringType())))),
)
