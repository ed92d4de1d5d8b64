"""Resolution and validation of the raw order-line feed.

A line can be delivered several times: exact copies, later corrections,
later cancellations and same-time versions that disagree.  Resolution keeps
one current version per ``transaction_id``.

The current version is found with one hash-partitioned aggregation that
combines partially on the map side, so a heavily resent id never lands in a
single task as raw rows:

* ``top``    = max over struct(loaded_at, payload...)  - latest version, largest payload
* ``bottom`` = min over struct(-loaded_at, payload...) - latest version, smallest payload

Two distinct rows share the latest load time exactly when ``top`` and
``bottom`` carry different payloads; that is a conflict.  Because max/min are
associative, the same aggregate state merges batch by batch for incremental
and streaming ingest (see ``line_state`` / ``merge_line_state``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterline.functions.lookup import keep_keys, mark_keys
from waterline.schemas import LINE_PAYLOAD
from waterline.operators.star_sql import with_star


def _payload() -> list[Column]:
    return [F.col(c) for c in LINE_PAYLOAD]


# Pricing never reads the free-text remarks, which can run to thousands of
# characters; version resolution for pricing compares their SHA-256 digest
# instead of carrying the text through the shuffle and the sort.
COMPARED_PAYLOAD = [c for c in LINE_PAYLOAD if c != "remarks"] + ["remarks_digest"]


def _compared_payload() -> list[Column]:
    return [F.col(c) for c in LINE_PAYLOAD if c != "remarks"] + [
        F.sha2(F.col("remarks"), 256).alias("remarks_digest")]


# Columns of a current version as ``current_versions`` returns it.
CURRENT_COLUMNS = ["transaction_id", "transaction_date", "loaded_at",
                   *[c for c in COMPARED_PAYLOAD if c != "transaction_date"], "conflict"]


def line_state(lines: DataFrame, by: tuple[str, ...] = ("transaction_id",), also: tuple[Column, ...] = ()) -> DataFrame:
    """Aggregate raw rows to mergeable state per id (or per ``by``): top and bottom, remarks as a digest.

    ``also`` holds further aggregates to compute on the way.
    """
    neg_load = (-F.unix_micros("loaded_at")).alias("neg_load")
    return (lines.groupBy(*by)
            .agg(F.max(F.struct(F.col("loaded_at"), *_compared_payload())).alias("top"),
                 F.min(F.struct(neg_load, *_compared_payload())).alias("bottom"), *also))


def _bottom_like_top() -> Column:
    """What ``bottom`` is unless the latest versions disagree."""
    return F.struct((-F.unix_micros("top.loaded_at")).alias("neg_load"), *[F.col(f"top.{c}").alias(c) for c in COMPARED_PAYLOAD])


def merge_line_state(*states: DataFrame) -> DataFrame:
    """Combine per-id states computed over different sets of rows."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return (union.groupBy("transaction_id")
            .agg(F.max("top").alias("top"), F.min(F.coalesce("bottom", _bottom_like_top())).alias("bottom")))


def resolve_state(state: DataFrame, extra: tuple[str, ...] = (),
                  payload: list[str] | None = None) -> DataFrame:
    """Current version per id from its state: payload, loaded_at and conflict flag.

    ``payload`` names the compared fields in the state's structs (default:
    those of ``line_state``); ``extra`` names further state columns to carry
    through unchanged.
    """
    payload = payload or COMPARED_PAYLOAD
    same = F.col("bottom").isNull() | F.struct(*[F.col(f"top.{c}") for c in payload]).eqNullSafe(
        F.struct(*[F.col(f"bottom.{c}") for c in payload]))
    conflict = ~same
    cols = {c: F.when(conflict, F.lit(None)).otherwise(F.col(f"top.{c}")).alias(c) for c in payload}
    return state.select("transaction_id", cols["transaction_date"], F.col("top.loaded_at").alias("loaded_at"),
                        *[cols[c] for c in payload if c != "transaction_date"],
                        *extra, conflict.alias("conflict"))


def split_resent(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current versions of ids that come once, and the raw rows of all other ids.

    Most ids come once, and then their only row is the current one; it is neither shuffled nor sorted.
    """
    marked = _mark_resent(lines)
    once = marked.where(~F.col("_resent")).select(
        "transaction_id", "loaded_at", *_compared_payload(), F.lit(False).alias("conflict")).select(*CURRENT_COLUMNS)
    return once, marked.where("_resent").drop("_resent")


def current_versions(lines: DataFrame, ever: Column | None = None) -> DataFrame:
    """One current version per transaction id, without the version count.

    This is what pricing needs.  Only the rows of ids that come more than once are brought together and compared.
    With ``ever``, a condition on a row's dates and codes, only ids with a version that meets it are returned.
    """
    once, several = split_resent(lines)
    if ever is None:
        return once.unionByName(resolve_state(line_state(several)))
    state = line_state(several, also=(F.max(ever).alias("_ever"),)).where("_ever")
    return once.where(ever).unionByName(resolve_state(state))


def by_quarter(current: DataFrame) -> DataFrame:
    """Current versions gathered by the quarter of their date, so that files written by quarter are few.

    A large quarter is split over several tasks by size.
    """
    return current.withColumn("_quarter", F.trunc("transaction_date", "quarter")).hint("rebalance", "_quarter")


def _mark_resent(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_resent``: true for all rows of ids that come more than once, and for few others.

    They are found from hashes of the id, so that only their rows need to be brought together.
    """
    key = F.xxhash64("transaction_id")
    resent = lines.groupBy(key.alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_id")
    return mark_keys(lines, key, resent, "_resent")


def compact_line_state(lines: DataFrame) -> DataFrame:
    """``line_state`` for storing: ``bottom`` is null where it would only repeat ``top``.

    Most ids come once; only the rows of the others are shuffled.
    """
    marked = _mark_resent(lines)
    several = line_state(marked.where("_resent"))
    bottom = F.when(~F.col("bottom").eqNullSafe(_bottom_like_top()), F.col("bottom")).alias("bottom")
    once = marked.where(~F.col("_resent")).select(
        "transaction_id", F.struct(F.col("loaded_at"), *_compared_payload()).alias("top"),
        F.lit(None).cast(several.schema["bottom"].dataType).alias("bottom"))
    return once.unionByName(several.select("transaction_id", "top", bottom))


def current_versions_by_quarter(lines: DataFrame) -> DataFrame:
    """``current_versions``, gathered by quarter, with about one shuffle of the feed in all."""
    return by_quarter(current_versions(lines))


def current_line_versions(lines: DataFrame) -> DataFrame:
    """Current version per id with ``version_count`` (distinct rows) and ``conflict``.

    Exact copies are removed first (a map-side-combined distinct), then each
    id's distinct rows are counted and resolved in the same aggregation.
    """
    neg_load = (-F.unix_micros("loaded_at")).alias("neg_load")
    state = (lines.dropDuplicates().groupBy("transaction_id")
             .agg(F.max(F.struct(F.col("loaded_at"), *_payload())).alias("top"),
                  F.min(F.struct(neg_load, *_payload())).alias("bottom"),
                  F.count(F.lit(1)).alias("version_count")))
    return resolve_state(state, extra=("version_count",), payload=LINE_PAYLOAD)


def rejection_reason(product_known: Column, distributor_known: Column) -> Column:
    """First broken validation rule of a current line, NULL when it is valid."""
    qty, disc = F.col("quantity_boxes"), F.col("discount_pct")
    return (F.when(F.col("conflict"), "conflict")
            .when(F.col("line_status") == "CANCELLED", "cancelled")
            .when(~product_known, "unknown_product")
            .when(~distributor_known, "unknown_distributor")
            .when(qty.isNull() | (qty <= 0), "bad_quantity")
            .when(disc.isNull() | (disc < 0) | (disc >= 1), "bad_discount"))


def with_rejection_reason(current: DataFrame, skus: DataFrame, partners: DataFrame) -> DataFrame:
    """Attach ``reason`` to current lines using exact id lookups in the masters.

    The looked-up attributes stay on the row, so the same join also serves enrichment.
    """
    p = skus.select(F.col("product_id").alias("_sku_id"), *[F.col(c) for c in skus.columns if c != "product_id"])
    d = partners.select(F.col("distributor_id").alias("_dst_id"),
                        *[F.col(c) for c in partners.columns if c != "distributor_id"])
    joined = (current.join(p, current["product_id"] == p["_sku_id"], "left")
              .join(d, current["distributor_id"] == d["_dst_id"], "left"))
    reason = rejection_reason(F.col("_sku_id").isNotNull(), F.col("_dst_id").isNotNull())
    return joined.withColumn("reason", reason).drop("_sku_id", "_dst_id")


def line_validation_quarantine(checked: DataFrame) -> DataFrame:
    """Rejected current lines with the first rule each breaks."""
    return checked.where(F.col("reason").isNotNull()).select("transaction_id", "reason", "loaded_at")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_line_audit(lines: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Ids whose first version arrived more than ``max_lag_days`` after the business date."""
    first = lines.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("transaction_date"),
        F.min("loaded_at").alias("first_loaded_at"))
    lag = F.datediff(utc_date(F.col("first_loaded_at")), F.col("transaction_date"))
    return (first.withColumn("lag_days", lag.cast("int"))
            .where(F.col("lag_days") > max_lag_days)
            .select("transaction_id", "transaction_date", "first_loaded_at", "lag_days",
                    F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")))


def line_change_log(lines: DataFrame) -> DataFrame:
    """Each later distinct version of a line with the names of the fields that changed.

    Versions are ordered by loaded_at, then quantity_boxes and discount_pct
    (nulls first), then the remaining fields so the order is always total.
    Few ids come more than once, so these are found first from the id column alone;
    only their rows are compared, exact copies combined map-side.
    """
    resent = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("transaction_id")
    distinct_rows = keep_keys(lines, resent).dropDuplicates()
    rest = [c for c in LINE_PAYLOAD if c not in ("quantity_boxes", "discount_pct")]
    order = [F.col("loaded_at").asc(), F.col("quantity_boxes").asc_nulls_first(),
             F.col("discount_pct").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in rest]]
    w = Window.partitionBy("transaction_id").orderBy(*order)
    prev = {c: F.lag(c).over(w) for c in ["loaded_at", *LINE_PAYLOAD]}
    numbered = distinct_rows.select(
        "transaction_id", "loaded_at", F.row_number().over(w).alias("version"),
        F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in sorted(LINE_PAYLOAD)]).alias("_chg"),
        (F.col("loaded_at") == prev["loaded_at"]).alias("same_load"))
    return (numbered.where(F.col("version") > 1)
            .select("transaction_id", F.col("version").cast("int"), "loaded_at",
                    F.filter("_chg", lambda x: x.isNotNull()).alias("changed"), "same_load"))


# SQL statement of each result above, for checking on a second engine ----------------

CURRENT_LINE_VERSIONS_SQL = with_star("""SELECT transaction_id, transaction_date, loaded_at, product_id, distributor_id, quantity_boxes,
       discount_pct, redeemed, line_status, source_system, remarks, version_count, conflict FROM current_lines""")

LINE_VALIDATION_QUARANTINE_SQL = with_star("""SELECT transaction_id, reason, loaded_at FROM checked WHERE reason IS NOT NULL""")

LATE_LINE_AUDIT_SQL = with_star("""SELECT transaction_id, transaction_date, first_loaded_at, lag_days,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month
FROM (SELECT transaction_id, min(transaction_date) AS transaction_date, min(loaded_at) AS first_loaded_at,
             CAST(date_diff('day', min(transaction_date), CAST(timezone('UTC', min(loaded_at)) AS DATE)) AS INTEGER) AS lag_days
      FROM txn_lines GROUP BY transaction_id)
WHERE lag_days > 14""")

LINE_CHANGE_LOG_SQL = with_star(""", d AS (SELECT DISTINCT * FROM txn_lines),
o AS (SELECT *, row_number() OVER w AS version,
             lag(loaded_at) OVER w AS p_loaded_at, lag(transaction_date) OVER w AS p_transaction_date,
             lag(product_id) OVER w AS p_product_id, lag(distributor_id) OVER w AS p_distributor_id,
             lag(quantity_boxes) OVER w AS p_quantity_boxes, lag(discount_pct) OVER w AS p_discount_pct,
             lag(redeemed) OVER w AS p_redeemed, lag(line_status) OVER w AS p_line_status,
             lag(source_system) OVER w AS p_source_system, lag(remarks) OVER w AS p_remarks
      FROM d WINDOW w AS (PARTITION BY transaction_id ORDER BY loaded_at, quantity_boxes NULLS FIRST, discount_pct NULLS FIRST,
                          transaction_date NULLS FIRST, product_id NULLS FIRST, distributor_id NULLS FIRST, redeemed NULLS FIRST,
                          line_status NULLS FIRST, source_system NULLS FIRST, remarks NULLS FIRST))
SELECT transaction_id, CAST(version AS INTEGER) AS version, loaded_at,
       list_filter([CASE WHEN discount_pct IS DISTINCT FROM p_discount_pct THEN 'discount_pct' END,
                    CASE WHEN distributor_id IS DISTINCT FROM p_distributor_id THEN 'distributor_id' END,
                    CASE WHEN line_status IS DISTINCT FROM p_line_status THEN 'line_status' END,
                    CASE WHEN product_id IS DISTINCT FROM p_product_id THEN 'product_id' END,
                    CASE WHEN quantity_boxes IS DISTINCT FROM p_quantity_boxes THEN 'quantity_boxes' END,
                    CASE WHEN redeemed IS DISTINCT FROM p_redeemed THEN 'redeemed' END,
                    CASE WHEN remarks IS DISTINCT FROM p_remarks THEN 'remarks' END,
                    CASE WHEN source_system IS DISTINCT FROM p_source_system THEN 'source_system' END,
                    CASE WHEN transaction_date IS DISTINCT FROM p_transaction_date THEN 'transaction_date' END],
                   lambda x: x IS NOT NULL) AS changed,
       loaded_at = p_loaded_at AS same_load
FROM o WHERE version > 1""")
