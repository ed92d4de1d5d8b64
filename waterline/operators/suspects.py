"""Orders that were probably keyed twice, under different transaction ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.numeric import as_double
from waterline.operators.reports import all_rows
from waterline.operators.star_sql import with_star

#: What two entries of one order have in common.
SAME = ["distributor_id", "product_id", "quantity_boxes", "discount_pct"]
BLOCK_DAYS = 28


def order_entries(priced: DataFrame) -> DataFrame:
    """The columns of valid lines by which entries of one order are recognised."""
    return priced.select("transaction_id", "transaction_date", "loaded_at", "source_system", *SAME, "net_revenue")


def duplicate_order_suspects(entries: DataFrame, max_days: int = 3) -> DataFrame:
    """Valid lines that repeat another line, with how sure it is that this is no coincidence.

    A line is suspected if the distributor ordered as many boxes of the product at the same discount up to
    ``max_days`` (at most 28) days before.  ``repeats_id`` is the last such line by business date, load time and id.
    ``certainty`` is the chance that no such line would turn up by coincidence, as orders of the product by the
    distributor, quantities and discounts are spread over the whole feed.

    Lines are compared in blocks of days, and the last days of a block once more in the next one.  So even a
    single, very frequent order is spread over many tasks.
    """
    day = F.unix_date("transaction_date")
    block, next_block = F.floor(day / BLOCK_DAYS), F.floor((day + max_days) / BLOCK_DAYS)
    placed = entries.withColumn("own_block", block).withColumn("block", F.explode(F.array_distinct(F.array(block, next_block))))
    before = Window.partitionBy(*SAME, "block").orderBy("transaction_date", "loaded_at", "transaction_id")
    previous = F.lag(F.struct("transaction_id", "transaction_date", "source_system")).over(before)
    pairs = (placed.withColumn("previous", previous).where("block = own_block")
             .withColumn("days_apart", F.datediff("transaction_date", "previous.transaction_date"))
             .where(F.col("days_apart") <= max_days))

    def spread(*keys: str) -> DataFrame:
        return entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("transaction_date").alias("first"),
                                          F.max("transaction_date").alias("last"))

    def share(key: str) -> DataFrame:
        return spread(key).select(key, (F.col("n") / F.sum("n").over(all_rows())).alias(f"{key}_share"))

    period = F.datediff(F.max("last").over(all_rows()), F.min("first").over(all_rows())) + 1
    daily = spread("distributor_id", "product_id").select("distributor_id", "product_id", (F.col("n") / period).alias("per_day"))
    by_chance = F.col("per_day") * (max_days + 1) * F.col("quantity_boxes_share") * F.col("discount_pct_share")
    return (pairs.join(daily, ["distributor_id", "product_id"]).join(share("quantity_boxes"), "quantity_boxes")
            .join(share("discount_pct"), "discount_pct")
            .select("transaction_id", F.col("previous.transaction_id").alias("repeats_id"), *SAME, "days_apart",
                    (F.col("source_system") != F.col("previous.source_system")).alias("other_source"),
                    as_double("net_revenue").alias("net_revenue"), F.exp(-by_chance).alias("certainty")))


# SQL statement of the result above, for checking on a second engine ------------------

DUPLICATE_ORDER_SUSPECTS_SQL = with_star(""", e AS (
    SELECT f.*, c.loaded_at, c.source_system FROM fact f JOIN current_lines c ON c.transaction_id = f.transaction_id),
matches AS (
    SELECT b.*, a.transaction_id AS repeats_id, a.source_system AS earlier_source,
           date_diff('day', a.transaction_date, b.transaction_date) AS days_apart,
           row_number() OVER (PARTITION BY b.transaction_id
                              ORDER BY a.transaction_date DESC, a.loaded_at DESC, a.transaction_id DESC) AS nearest
    FROM e a JOIN e b ON a.distributor_id = b.distributor_id AND a.product_id = b.product_id
         AND a.quantity_boxes = b.quantity_boxes AND a.discount_pct = b.discount_pct
         AND (a.transaction_date, a.loaded_at, a.transaction_id) < (b.transaction_date, b.loaded_at, b.transaction_id)
    WHERE date_diff('day', a.transaction_date, b.transaction_date) <= 3),
whole AS (SELECT count(*) AS n, date_diff('day', min(transaction_date), max(transaction_date)) + 1 AS days FROM e)
SELECT transaction_id, repeats_id, distributor_id, product_id, quantity_boxes, discount_pct, CAST(days_apart AS INTEGER) AS days_apart,
       source_system <> earlier_source AS other_source, CAST(net_revenue AS DOUBLE) AS net_revenue,
       exp(-4 * (SELECT count(*) FROM e WHERE e.distributor_id = m.distributor_id AND e.product_id = m.product_id) / whole.days
           * (SELECT count(*) FROM e WHERE e.quantity_boxes = m.quantity_boxes) / whole.n
           * (SELECT count(*) FROM e WHERE e.discount_pct = m.discount_pct) / whole.n) AS certainty
FROM matches m, whole WHERE nearest = 1""")
