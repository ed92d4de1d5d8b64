"""Whole jobs: build and store the star schema, run the report suites, write
the report files and the dashboard feed, and read the feed back for tiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waterline.operators import analysis, closing, dashboard, fact as fact_ops, reports
from waterline.operators.fact import FactBuild, fact_from_priced, prepare_masters, price_lines, checked_lines
from waterline.operators.lines import CURRENT_COLUMNS, by_quarter, current_versions, current_versions_by_quarter, \
    line_validation_quarantine, utc_date, with_rejection_reason
from waterline.operators.summaries import row_counts, table_profile, validation_summary
from waterline.plans.frozen import FrozenQuarters
from waterline.schemas import FEED, MASTER_SCHEMAS
from waterline.session import reliable_checkpoint
from waterline.sources import files
from waterline.sources.tables import Masters, read_lines, read_masters

CLOSED_LINES = "transaction_id string, net_revenue decimal(18,2), rebate_amount decimal(18,2), closes date, year int, quarter int"
STATEMENTS = ("distributor_id string, year int, quarter int, earned decimal(18,2), adjustment decimal(18,2), "
              "payable decimal(18,2), paid_to_date decimal(18,2)")


def build_fact_checkpointed(lines: DataFrame, masters: Masters) -> FactBuild:
    """Build the fact and quarantine from one resolution of the feed.

    The validated current lines are checkpointed to the reliable checkpoint
    folder, so writing both outputs does not resolve the feed twice and a lost
    executor does not send the job back to the raw feed.  They are gathered by
    quarter while they are still narrow, for ``write_fact``.
    """
    pm = prepare_masters(masters)
    checked = reliable_checkpoint(with_rejection_reason(current_versions_by_quarter(lines), pm.skus, pm.partners))
    priced = price_lines(checked.where(F.col("reason").isNull()), pm)
    return FactBuild(priced=priced, fact=fact_from_priced(priced), quarantine=line_validation_quarantine(checked))


@dataclass(frozen=True)
class StarSchema:
    """Where a star-schema build put its tables, and its checks."""

    root: str
    fact: DataFrame
    quarantine: DataFrame
    profile: DataFrame
    summary: DataFrame


def write_star_schema(spark: SparkSession, data_dir: str, out_dir: str) -> StarSchema:
    """Read the feed and masters, build the fact, and write fact, quarantine and masters.

    The fact is Parquet partitioned by year and quarter, with its row counts and
    totals beside it; every output replaces an earlier run in ``out_dir``.
    """
    lines, masters = read_lines(spark, data_dir), read_masters(spark, data_dir)
    build = build_fact_checkpointed(lines, masters)
    root = out_dir.rstrip("/")
    files.write_fact(build.fact, f"{root}/fact", gathered=True)
    files.write_parquet(build.quarantine, f"{root}/quarantine")
    for name, df in masters.as_dict().items():
        files.write_parquet(df, f"{root}/{name}")
    fact = files.read_fact(spark, f"{root}/fact")
    stored = Masters(**{n: files.read_master_parquet(spark, f"{root}/{n}", n) for n in MASTER_SCHEMAS})
    checks = {"table_profile": table_profile(stored, fact), "validation_summary": validation_summary(fact)}
    for name, df in checks.items():
        files.write_parquet(df, f"{root}/{name}")
    return StarSchema(root=root, fact=fact, quarantine=spark.read.parquet(f"{root}/quarantine"),
                      profile=spark.read.parquet(f"{root}/table_profile"),
                      summary=spark.read.parquet(f"{root}/validation_summary"))


def written_table_counts(star: StarSchema) -> DataFrame:
    """Rows written per table, counted from the stored files."""
    spark = star.fact.sparkSession
    tables = {name: files.read_master_parquet(spark, f"{star.root}/{name}", name) for name in MASTER_SCHEMAS}
    tables["fact"] = star.fact
    return row_counts(tables, "table_name")


# SQL report suite ------------------------------------------------------------

def register_views(fact: DataFrame, masters: Masters) -> None:
    """Expose the fact and the six masters to SQL under their names."""
    fact.createOrReplaceTempView("fact")
    for name, df in masters.as_dict().items():
        df.createOrReplaceTempView(name)


def sql_reports(spark: SparkSession) -> dict[str, DataFrame]:
    """The ten pricing, channel and promotion reports over the registered views."""
    fact, t = spark.table("fact"), spark.table
    return {
        "quarterly_kpis": reports.quarterly_kpis(fact),
        "family_price_position": reports.family_price_position(fact, t("rival_prices")),
        "monthly_price_realization": reports.monthly_price_realization(fact),
        "distributor_contract_scorecard": reports.distributor_contract_scorecard(
            fact, t("channel_partners"), t("partner_contracts")),
        "promotion_roi": reports.promotion_roi(fact, t("rebate_programs")),
        "discount_bands": reports.discount_bands(fact),
        "family_qoq_growth": reports.family_qoq_growth(fact),
        "concentration_hhi": reports.concentration_hhi(fact),
        "family_deep_dive": reports.family_deep_dive(fact),
        "pricing_recommendations": reports.pricing_recommendations(fact, t("rival_prices")),
    }


# Analysis reports and feed ----------------------------------------------------

def analysis_reports(fact: DataFrame, masters: Masters) -> dict[str, DataFrame]:
    """The six analysis report tables, each sorted in its report order."""
    return {
        "quarterly_summary": analysis.quarterly_summary(fact).orderBy("year", "quarter"),
        "family_analysis": analysis.family_analysis(fact, masters.rival_prices)
        .orderBy(F.col("net_revenue").desc(), "family", "lens_type", "replacement"),
        "distributor_scorecard": analysis.distributor_scorecard(fact)
        .orderBy(F.col("net_revenue").desc(), "distributor_name", "distributor_tier"),
        "promotion_summary": analysis.promotion_summary(fact, masters.rebate_programs)
        .orderBy(F.col("net_roi").desc_nulls_last(), "promo_name", "promo_type"),
        "price_opportunities": analysis.price_opportunities(fact, masters.sku_master, masters.rival_prices)
        .orderBy("product_name", "family", "lens_type", "replacement"),
        "monthly_trend": analysis.monthly_trend(fact).orderBy("year", "month"),
    }


def write_report_files(report_tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as one headered CSV (small, aggregated tables) and count the rows written."""
    spark = next(iter(report_tables.values())).sparkSession
    back = {}
    for name, df in report_tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        files.write_csv(df, path, single_file=True)
        back[name] = files.read_csv(spark, path, df.schema)
    return row_counts(back, "report")


def feed_document(fact: DataFrame, masters: Masters, year: int | None = None) -> DataFrame:
    return dashboard.dashboard_feed(fact, masters.rebate_programs, masters.rival_prices, masters.partner_contracts,
                                    year)


def write_feed_document(doc: DataFrame, path: str) -> DataFrame:
    """Write the feed as one JSON document and return the length of each section as stored."""
    files.write_json_document(doc, path)
    return feed_section_sizes(read_feed_document(doc.sparkSession, path))


def read_feed_document(spark: SparkSession, path: str) -> DataFrame:
    return files.read_json_document(spark, path, FEED)


def feed_section_sizes(doc: DataFrame) -> DataFrame:
    sizes = F.array(*[F.struct(F.lit(s).alias("section"), F.size(s).cast("long").alias("elements"))
                      for s in dashboard.FEED_SECTIONS])
    return doc.select(F.inline(sizes))


def feed_quarterly(doc: DataFrame) -> DataFrame:
    """The feed's quarterly section as rows (q, r, rb, a), in array order."""
    return doc.select(F.inline("quarterly")).select("q", "r", "rb", "a")


def dashboard_tiles(doc: DataFrame) -> DataFrame:
    """Overview and campaign tiles computed from the feed document alone."""
    q = doc.select(F.inline("quarterly")).select(
        F.col("y").alias("year"), F.substring("q", 2, 2).cast("int").alias("period"), F.col("q").alias("label"),
        F.col("r").alias("revenue"), F.col("rb").alias("rebate"), F.col("a").cast(DecimalType(12, 4)).alias("asp_exact"),
        F.col("n").alias("lines"), F.col("u").alias("lenses"))
    headline = dashboard.headline_kpis_from_quarters(q)
    promos = doc.select(F.inline("promos")).select("sp", "ir", "rt")
    return dashboard.merge_single_rows([headline, dashboard.promotion_portfolio(promos)])


def run_analysis_outputs(fact: DataFrame, masters: Masters, out_dir: str) -> tuple[DataFrame, str]:
    """Compute and write the six reports, two digests of them and the feed.

    Returns counts per report and feed, and the feed's path.
    """
    tables = analysis_reports(fact, masters)
    counts = write_report_files(tables, f"{out_dir}/reports")
    files.write_csv(analysis.concentration_summary(tables["distributor_scorecard"]),
                    f"{out_dir}/digests/concentration_summary", single_file=True)
    files.write_csv(analysis.top_recommendations(tables["price_opportunities"]),
                    f"{out_dir}/digests/top_recommendations", single_file=True)
    feed_path = f"{out_dir}/dashboard_feed"
    files.write_json_document(feed_document(fact, masters), feed_path)
    feed_row = read_feed_document(fact.sparkSession, feed_path).agg(
        F.lit("dashboard_feed").alias("report"), F.count(F.lit(1)).alias("row_count"))
    return counts.unionByName(feed_row).withColumnRenamed("report", "output"), feed_path


def rebuild_fact_year(spark: SparkSession, data_dir: str, star_root: str, year: int) -> DataFrame:
    """Recompute one business year of a stored star schema from the current feed and masters.

    Only ``fact/year=<year>`` is rewritten; other years keep their stored rows
    even if they would now price differently.  Lines with a version dated in
    ``year`` that are now rejected replace their earlier quarantine rows; that
    includes conflicts, whose current version has no date.
    """
    root = star_root.rstrip("/")
    lines, masters = read_lines(spark, data_dir), read_masters(spark, data_dir)
    pm = prepare_masters(masters)
    current = current_versions(lines, ever=F.year("transaction_date") == year).where(
        (F.year("transaction_date") == year) | F.col("conflict"))
    in_year = reliable_checkpoint(with_rejection_reason(by_quarter(current), pm.skus, pm.partners))
    new_rows = fact_from_priced(price_lines(in_year.where(F.col("reason").isNull()), pm))
    new_rows.drop("year").write.mode("overwrite").partitionBy("quarter").parquet(f"{root}/fact/year={year}")

    old_q = spark.read.parquet(f"{root}/quarantine")
    refreshed = old_q.join(in_year.select("transaction_id"), "transaction_id", "left_anti") \
        .unionByName(line_validation_quarantine(in_year))
    reliable_checkpoint(refreshed).write.mode("overwrite").parquet(f"{root}/quarantine")
    return files.read_fact(spark, f"{root}/fact")


def passed_quarters(lines: DataFrame, close_days: int = 14) -> DataFrame:
    """(year, quarter) of all order lines whose close the feed has passed."""
    date = F.col("transaction_date")
    dated = lines.groupBy(F.year(date).alias("year"), F.quarter(date).alias("quarter"),
                          closing.closing_date(date, close_days).alias("closes")).agg(F.max("loaded_at").alias("latest"))
    latest = utc_date(F.max("latest").over(reports.all_rows()))
    return dated.select("year", "quarter", (F.col("closes") <= latest).alias("passed")).where("passed").drop("passed")


def close_quarters(spark: SparkSession, data_dir: str, root: str, close_days: int = 14) -> DataFrame:
    """Freeze the lines of every quarter whose close the feed has passed, then restate all quarters.

    Frozen lines lie in ``root/closed``.  A quarter closed there is never computed
    again, so later feeds and corrected masters leave its closed figures as they
    were.  A quarter still open counts with the lines delivered so far.
    """
    lines, masters = read_lines(spark, data_dir), read_masters(spark, data_dir)
    frozen = FrozenQuarters(spark, f"{root.rstrip('/')}/closed", CLOSED_LINES)
    known = reliable_checkpoint(frozen.still_open(closing.closed_lines(lines, prepare_masters(masters), close_days)))
    passed = reliable_checkpoint(frozen.still_open(passed_quarters(lines, close_days)))
    frozen.freeze(known.join(passed, ["year", "quarter"], "left_semi").select(*frozen.rows().columns), passed)
    return closing.restatement(frozen.rows().unionByName(frozen.still_open(known)), fact_ops.build_fact(lines, masters).fact)


def settle_growth_rebates(spark: SparkSession, data_dir: str, root: str, close_days: int = 14) -> DataFrame:
    """State every distributor's growth rebate at each quarter close, and settle what changed in earlier quarters.

    Statements of passed quarters lie in ``root/statements`` and stay as they were issued; the next
    statement settles against what they paid.  A quarter still open is stated from the lines delivered so far.
    """
    lines, masters = read_lines(spark, data_dir), read_masters(spark, data_dir)
    issued = FrozenQuarters(spark, f"{root.rstrip('/')}/statements", STATEMENTS)
    amounts = reliable_checkpoint(closing.amounts_by_close(lines, prepare_masters(masters), close_days))
    due = issued.still_open(closing.growth_rebates_at_closes(amounts, masters.channel_partners))
    earlier = issued.rows()
    new = reliable_checkpoint(issued.still_open(closing.settlements(
        earlier.select(*due.columns).unionByName(due)))).select(*earlier.columns)
    passed = reliable_checkpoint(issued.still_open(passed_quarters(lines, close_days)))
    issued.freeze(new.join(passed, ["year", "quarter"], "left_semi").select(*earlier.columns), passed)
    return issued.rows().unionByName(issued.still_open(new))


def repair_quarantine(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Mend mistyped quarantined lines and write the fact with them, and the quarantine without them.

    Returns the repaired lines with what was changed and how they are priced.
    """
    pm = prepare_masters(read_masters(spark, data_dir))
    checked = reliable_checkpoint(checked_lines(read_lines(spark, data_dir), pm))
    rejected = checked.where(F.col("reason").isNotNull()).select(*CURRENT_COLUMNS)
    mended = reliable_checkpoint(closing.repaired_lines(rejected, pm.skus, pm.partners))
    repaired = price_lines(mended.where(F.col("reason").isNull()), pm)
    accepted = fact_from_priced(price_lines(checked.where(F.col("reason").isNull()), pm))
    files.write_fact(accepted.unionByName(fact_from_priced(repaired)), f"{root.rstrip('/')}/fact")
    files.write_parquet(line_validation_quarantine(mended), f"{root.rstrip('/')}/quarantine")
    return repaired.select("transaction_id", "repairs", "product_id", "distributor_id", "discount_pct", "net_revenue",
                           "eligible_promo_id", "rebate_amount")


# SQL statements of what the jobs return ---------------------------------------------


def _counted(label: str, named: dict[str, str]) -> str:
    """One row per named statement with the number of rows it returns."""
    parts = [f"SELECT '{name}' AS {label}, count(*) AS row_count FROM ({sql})" for name, sql in named.items()]
    return " UNION ALL ".join(parts)


WRITE_STAR_SQL = _counted("table_name", {
    **{name: f"SELECT * FROM {name}" for name in MASTER_SCHEMAS}, "fact": fact_ops.BUILD_STAR_SCHEMA_SQL})

SQL_ANALYSIS_REPORTS_SQL = _counted("report", {
    "quarterly_kpis": reports.QUARTERLY_KPIS_SQL, "family_price_position": reports.FAMILY_PRICE_POSITION_SQL,
    "monthly_price_realization": reports.MONTHLY_PRICE_REALIZATION_SQL,
    "distributor_contract_scorecard": reports.DISTRIBUTOR_CONTRACT_SCORECARD_SQL,
    "promotion_roi": reports.PROMOTION_ROI_SQL, "discount_bands": reports.DISCOUNT_BANDS_SQL,
    "family_qoq_growth": reports.FAMILY_QOQ_GROWTH_SQL, "concentration_hhi": reports.CONCENTRATION_HHI_SQL,
    "family_deep_dive": reports.FAMILY_DEEP_DIVE_SQL, "pricing_recommendations": reports.PRICING_RECOMMENDATIONS_SQL})

_REPORT_FILE_SQL = {
    "quarterly_summary": analysis.QUARTERLY_SUMMARY_SQL, "family_analysis": analysis.FAMILY_ANALYSIS_SQL,
    "distributor_scorecard": analysis.DISTRIBUTOR_SCORECARD_SQL, "promotion_summary": analysis.PROMOTION_SUMMARY_SQL,
    "price_opportunities": analysis.PRICE_OPPORTUNITIES_SQL, "monthly_trend": analysis.MONTHLY_TREND_SQL}

WRITE_REPORTS_SQL = _counted("report", _REPORT_FILE_SQL)

PYTHON_ANALYSIS_REPORTS_SQL = _counted("output", {**_REPORT_FILE_SQL, "dashboard_feed": "SELECT 1"})

DASHBOARD_KPIS_SQL = (f"SELECT * FROM ({dashboard.HEADLINE_KPIS_SQL}) AS h "
                      f"CROSS JOIN ({dashboard.PROMOTION_PORTFOLIO_SQL}) AS p")
