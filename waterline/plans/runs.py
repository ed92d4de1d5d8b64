"""One runnable entry point per report or job: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw feed (``txn_lines.parquet``) and the six master
tables.  Each runner reads them with declared schemas, builds what it needs
and returns a lazy DataFrame; jobs that write files put them in a new folder
under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waterline.operators import analysis, campaigns, channel, closing, dashboard, estimates, fact as fact_ops, findings, growth
from waterline.operators import lines as line_ops, reports, summaries, suspects
from waterline.operators.fact import build_fact
from waterline.plans import jobs
from waterline.schemas import FACT, FACT_COLUMNS
from waterline.session import fresh_folder, reliable_checkpoint
from waterline.sources import files
from waterline.sources.tables import Masters, read_lines, read_masters, read_table
from waterline.streaming import feed as streams


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Masters]:
    return read_lines(spark, data_dir), read_masters(spark, data_dir)


def _build(spark: SparkSession, data_dir: str):
    lines, masters = _inputs(spark, data_dir)
    return build_fact(lines, masters), masters


def _fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Masters]:
    build, masters = _build(spark, data_dir)
    return build.fact, masters


def _stored_fact(spark: SparkSession, data_dir: str, columns: list[str] = FACT_COLUMNS) -> tuple[DataFrame, Masters]:
    """The fact's ``columns`` written once as Parquet, for jobs that read them many times; no others are computed."""
    fact, masters = _fact(spark, data_dir)
    path = fresh_folder(spark, "fact")
    files.write_parquet(fact.select(*columns), path)
    return spark.read.schema(StructType([FACT[c] for c in columns])).parquet(path), masters


# Resolving and validating the feed ------------------------------------------

def current_line_versions(spark, data_dir):
    return line_ops.current_line_versions(read_lines(spark, data_dir))


def line_validation_quarantine(spark, data_dir):
    path = fresh_folder(spark, "quarantine")
    files.write_parquet(_build(spark, data_dir)[0].quarantine, path)
    return spark.read.parquet(path)


def late_line_audit(spark, data_dir):
    return line_ops.late_line_audit(read_lines(spark, data_dir))


def line_change_log(spark, data_dir):
    return line_ops.line_change_log(read_lines(spark, data_dir))


def quarantine_summary(spark, data_dir):
    masters = read_masters(spark, data_dir)
    return summaries.quarantine_summary(read_lines(spark, data_dir), masters.sku_master, masters.channel_partners)


def duplicate_order_suspects(spark, data_dir):
    build, _ = _build(spark, data_dir)
    return suspects.duplicate_order_suspects(reliable_checkpoint(suspects.order_entries(build.priced)))


# Steps of the fact build ---------------------------------------------------------

def enrich_lines(spark, data_dir):
    return fact_ops.enrich_lines(_build(spark, data_dir)[0].priced)


def adjust_list_price(spark, data_dir):
    return fact_ops.adjust_list_price(_build(spark, data_dir)[0].priced)


def tier_discount_check(spark, data_dir):
    return fact_ops.tier_discount_check(_build(spark, data_dir)[0].priced)


def price_waterfall(spark, data_dir):
    return fact_ops.price_waterfall(_build(spark, data_dir)[0].priced)


def assign_promotion(spark, data_dir):
    return fact_ops.assign_promotion(_build(spark, data_dir)[0].priced)


def apply_rebates(spark, data_dir):
    return fact_ops.apply_rebates(_build(spark, data_dir)[0].priced)


def add_calendar(spark, data_dir):
    return fact_ops.add_calendar(_build(spark, data_dir)[0].priced)


def parse_program_families(spark, data_dir):
    return fact_ops.program_families(read_masters(spark, data_dir).rebate_programs)


# Jobs that store the star schema ---------------------------------------------------

def build_star_schema(spark, data_dir):
    return jobs.write_star_schema(spark, data_dir, fresh_folder(spark, "star")).fact


def write_star(spark, data_dir):
    return jobs.written_table_counts(jobs.write_star_schema(spark, data_dir, fresh_folder(spark, "star")))


def table_profile(spark, data_dir):
    fact, masters = _fact(spark, data_dir)
    return summaries.table_profile(masters, fact)


def validation_summary(spark, data_dir):
    return summaries.validation_summary(_fact(spark, data_dir)[0])


# SQL report suite -----------------------------------------------------------------

def sql_analysis_reports(spark, data_dir):
    fact, masters = _stored_fact(spark, data_dir)
    jobs.register_views(fact, masters)
    return summaries.row_counts(jobs.sql_reports(spark))


def competitor_benchmark(spark, data_dir):
    return reports.competitor_benchmark(read_masters(spark, data_dir).rival_prices)


def quarterly_kpis(spark, data_dir):
    return reports.quarterly_kpis(_fact(spark, data_dir)[0])


def family_price_position(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return reports.family_price_position(fact, m.rival_prices)


def monthly_price_realization(spark, data_dir):
    return reports.monthly_price_realization(_fact(spark, data_dir)[0])


def distributor_contract_scorecard(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return reports.distributor_contract_scorecard(fact, m.channel_partners, m.partner_contracts)


def promotion_roi(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return reports.promotion_roi(fact, m.rebate_programs)


def discount_bands(spark, data_dir):
    return reports.discount_bands(_fact(spark, data_dir)[0])


def family_qoq_growth(spark, data_dir):
    return reports.family_qoq_growth(_fact(spark, data_dir)[0])


def concentration_hhi(spark, data_dir):
    return reports.concentration_hhi(_fact(spark, data_dir)[0])


def family_deep_dive(spark, data_dir):
    return reports.family_deep_dive(_fact(spark, data_dir)[0])


def pricing_recommendations(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return reports.pricing_recommendations(fact, m.rival_prices)


# Analysis reports ---------------------------------------------------------------

def python_analysis_reports(spark, data_dir):
    fact, masters = _stored_fact(spark, data_dir)
    counts, _ = jobs.run_analysis_outputs(fact, masters, fresh_folder(spark, "analysis"))
    return counts


def write_reports(spark, data_dir):
    fact, masters = _stored_fact(spark, data_dir)
    return jobs.write_report_files(jobs.analysis_reports(fact, masters), fresh_folder(spark, "reports"))


def write_feed(spark, data_dir):
    fact, masters = _stored_fact(spark, data_dir, dashboard.FEED_INPUT)
    return jobs.write_feed_document(jobs.feed_document(fact, masters), fresh_folder(spark, "feed"))


def dashboard_kpis(spark, data_dir):
    fact, masters = _stored_fact(spark, data_dir, dashboard.FEED_INPUT)
    path = fresh_folder(spark, "feed")
    jobs.write_feed_document(jobs.feed_document(fact, masters), path)
    return jobs.dashboard_tiles(jobs.read_feed_document(spark, path))


def quarterly_summary(spark, data_dir):
    return analysis.quarterly_summary(_fact(spark, data_dir)[0])


def family_analysis(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return analysis.family_analysis(fact, m.rival_prices)


def distributor_scorecard(spark, data_dir):
    return analysis.distributor_scorecard(_fact(spark, data_dir)[0])


def concentration_summary(spark, data_dir):
    return analysis.concentration_summary(analysis.distributor_scorecard(_fact(spark, data_dir)[0]))


def promotion_summary(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return analysis.promotion_summary(fact, m.rebate_programs)


def price_opportunities(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return analysis.price_opportunities(fact, m.sku_master, m.rival_prices)


def top_recommendations(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return analysis.top_recommendations(analysis.price_opportunities(fact, m.sku_master, m.rival_prices))


def monthly_trend(spark, data_dir):
    return analysis.monthly_trend(_fact(spark, data_dir)[0])


# Dashboard tables ---------------------------------------------------------------

def period_series(spark, data_dir):
    return dashboard.period_series(_fact(spark, data_dir)[0])


def top_product_matrix(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return dashboard.top_product_matrix(fact, m.rival_prices)


def campaign_status(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return dashboard.campaign_status(fact, m.rebate_programs)


def distributor_matrix(spark, data_dir):
    return dashboard.distributor_matrix(_fact(spark, data_dir)[0])


def headline_kpis(spark, data_dir):
    return dashboard.headline_kpis(_fact(spark, data_dir)[0])


def promotion_portfolio(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return dashboard.promotion_portfolio(dashboard.campaign_status(fact, m.rebate_programs))


def competitor_comparison(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return dashboard.competitor_comparison(dashboard.top_product_matrix(fact, m.rival_prices))


def dashboard_feed(spark, data_dir):
    fact, m = _stored_fact(spark, data_dir, dashboard.FEED_INPUT)
    return jobs.feed_document(fact, m)


def dashboard_findings(spark, data_dir):
    fact, m = _stored_fact(spark, data_dir)
    return dashboard.dashboard_findings(fact, m.rebate_programs, m.rival_prices, m.partner_contracts)


# Findings --------------------------------------------------------------------------

def eligible_redemption_rate(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return findings.eligible_redemption_rate(fact, m.rebate_programs)


def half_year_price_change(spark, data_dir):
    return findings.half_year_price_change(_fact(spark, data_dir)[0])


def price_increase_scenarios(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return findings.price_increase_scenarios(analysis.price_opportunities_exact(fact, m.sku_master, m.rival_prices))


def promotion_actions(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return findings.promotion_actions(fact, analysis.promotion_summary_exact(fact, m.rebate_programs),
                                      m.rebate_programs)


def contract_renewals(spark, data_dir):
    return findings.contract_renewals(read_masters(spark, data_dir).partner_contracts)


def distributor_growth_risk(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return findings.distributor_growth_risk(fact, m.channel_partners, m.partner_contracts)


def growth_rebate(spark, data_dir):
    return findings.growth_rebate(_fact(spark, data_dir)[0])


def active_contract_asof(spark, data_dir):
    m = read_masters(spark, data_dir)
    return findings.active_contract_asof(m.channel_partners, m.partner_contracts)


def contract_discount_compliance(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return findings.contract_discount_compliance(fact, m.partner_contracts)


def contract_chain_history(spark, data_dir):
    return findings.contract_chain_history(read_masters(spark, data_dir).partner_contracts)


# Added summaries -------------------------------------------------------------------

def discount_exceptions_by_distributor(spark, data_dir):
    return summaries.discount_exceptions_by_distributor(_build(spark, data_dir)[0].priced)


def rebate_accrual_vs_expected(spark, data_dir):
    return summaries.rebate_accrual_vs_expected(_fact(spark, data_dir)[0])


def margin_after_rebate_by_family(spark, data_dir):
    return summaries.margin_after_rebate_by_family(_fact(spark, data_dir)[0])


def yearly_kpis_comparison(spark, data_dir):
    return summaries.yearly_kpis_comparison(_fact(spark, data_dir)[0])


def concentration_by_region_tier(spark, data_dir):
    return summaries.concentration_by_region_tier(_fact(spark, data_dir)[0])


def campaign_overlap_shadowing(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return campaigns.campaign_overlap_shadowing(fact, m.rebate_programs)


def campaign_incremental_revenue(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return campaigns.campaign_incremental_revenue(fact, m.rebate_programs)


def contract_volume_attainment(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return channel.contract_volume_attainment(fact, m.partner_contracts, read_table(spark, data_dir, "commitment_units"))


def distributor_price_dispersion(spark, data_dir):
    return channel.distributor_price_dispersion(_build(spark, data_dir)[0].priced)


def revenue_change_bridge(spark, data_dir):
    return growth.revenue_change_bridge(_fact(spark, data_dir)[0])


def family_volume_forecast(spark, data_dir):
    return growth.family_volume_forecast(_fact(spark, data_dir)[0])


def revenue_subtotals(spark, data_dir):
    return summaries.revenue_subtotals(_fact(spark, data_dir)[0])


def price_change_passthrough(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return growth.price_change_passthrough(fact, m.price_factors)


def campaign_withdrawal_savings(spark, data_dir):
    fact, m = _fact(spark, data_dir)
    return campaigns.campaign_withdrawal_savings(fact, m.rebate_programs)


def refused_rebate_claims(spark, data_dir):
    lines, m = _inputs(spark, data_dir)
    return campaigns.refused_rebate_claims(fact_ops.checked_lines(lines, fact_ops.prepare_masters(m)), m.rebate_programs)


def distributor_mix_gaps(spark, data_dir):
    return channel.distributor_mix_gaps(_fact(spark, data_dir)[0])


def distributor_lapse_risk(spark, data_dir):
    return channel.distributor_lapse_risk(_fact(spark, data_dir)[0])


def open_quarter_nowcast(spark, data_dir):
    lines, m = _inputs(spark, data_dir)
    return closing.open_quarter_nowcast(reliable_checkpoint(closing.amounts_by_close(lines, fact_ops.prepare_masters(m))))


def growth_rebate_settlement(spark, data_dir):
    return jobs.settle_growth_rebates(spark, data_dir, fresh_folder(spark, "settlement"))


def quarter_close_restatement(spark, data_dir):
    return jobs.close_quarters(spark, data_dir, fresh_folder(spark, "close"))


def quarantine_repair_replay(spark, data_dir):
    return jobs.repair_quarantine(spark, data_dir, fresh_folder(spark, "repair"))


# Estimates and models -----------------------------------------------------------

def approx_distinct_transactions_by_quarter(spark, data_dir):
    return estimates.approx_distinct_transactions_by_quarter(_fact(spark, data_dir)[0])


def approx_net_price_quantiles(spark, data_dir):
    return estimates.approx_net_price_quantiles(_fact(spark, data_dir)[0])


def approx_heavy_distributors(spark, data_dir):
    return estimates.approx_heavy_distributors(_fact(spark, data_dir)[0])


def redemption_propensity_model(spark, data_dir):
    return estimates.redemption_propensity_model(_build(spark, data_dir)[0].priced)


def price_elasticity_by_family(spark, data_dir):
    return estimates.price_elasticity_by_family(_fact(spark, data_dir)[0])


# Streaming ------------------------------------------------------------------------

def streaming_fact_ingest(spark, data_dir):
    return streams.ingest_feed(spark, data_dir, fresh_folder(spark, "stream-fact")).fact()


def streaming_monthly_kpis(spark, data_dir):
    return streams.monthly_kpis_from_stream(spark, data_dir, fresh_folder(spark, "stream-monthly"))


def streaming_campaign_accrual(spark, data_dir):
    return streams.campaign_accrual_from_stream(spark, data_dir, fresh_folder(spark, "stream-accrual"))


def streaming_growth_rebate(spark, data_dir):
    return streams.growth_rebate_from_stream(spark, data_dir, fresh_folder(spark, "stream-growth"))


def streaming_late_line_alerts(spark, data_dir):
    return streams.late_line_alerts_from_stream(spark, data_dir, fresh_folder(spark, "stream-alerts"))


def streaming_feed_arrival_monitor(spark, data_dir):
    return streams.arrival_monitor_from_stream(spark, data_dir, fresh_folder(spark, "stream-arrivals"))
