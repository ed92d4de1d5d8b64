"""Physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from waterline.plans import runs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_fact_build_shuffles_the_feed_once(spark, data_root):
    plan = _plan(runs.price_waterfall(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 1
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["quarterly_kpis", "distributor_contract_scorecard", "promotion_roi",
                                  "contract_discount_compliance", "dashboard_feed", "headline_kpis",
                                  "concentration_by_region_tier", "family_qoq_growth"])
def test_no_cross_or_nested_loop_joins(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, f"{data_root}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_feed_scan_is_pruned_for_late_lines(spark, data_root):
    plan = _plan(runs.late_line_audit(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "remarks" not in schema and "discount_pct" not in schema
