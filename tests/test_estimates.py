"""Approximate summaries and models checked against brute-force answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from waterline.operators import estimates
from waterline.plans import runs


def test_distinct_estimate_within_bound(spark, data_root):
    fact, _ = runs._fact(spark, f"{data_root}/sf0.01")
    got = estimates.approx_distinct_transactions_by_quarter(fact).toPandas()
    exact = fact.groupBy("year", "quarter").agg(F.count_distinct("transaction_id").alias("n")).toPandas()
    m = got.merge(exact, on=["year", "quarter"])
    assert len(m) == len(exact)
    assert ((m["approx_transactions"] - m["n"]).abs() <= 0.05 * m["n"]).all()
    assert (m.loc[m["n"] < 100, "approx_transactions"] == m.loc[m["n"] < 100, "n"]).all()


def test_quantiles_within_rank_tolerance(spark, data_root):
    fact, _ = runs._fact(spark, f"{data_root}/sf0.01")
    got = estimates.approx_net_price_quantiles(fact).toPandas()
    prices = fact.select("product_id", F.col("net_price_per_lens").cast("double").alias("p")).toPandas()
    for row in got.itertuples():
        values = np.sort(prices.loc[prices["product_id"] == row.product_id, "p"].to_numpy())
        n = len(values)
        assert n == row.lines
        tol = max(1, int(np.ceil(0.01 * n)))
        for q, target in ((float(row.p50), 0.5), (float(row.p90), 0.9)):
            lo = np.searchsorted(values, q, side="left") + 1     # ranks held by this value
            hi = np.searchsorted(values, q, side="right")
            assert hi >= lo, "quantile must be one of the product's prices"
            goal = target * n
            assert lo - tol <= goal <= hi + tol
        assert row.p50 <= row.p90


def test_heavy_distributors_rule(spark, data_root):
    fact, _ = runs._fact(spark, f"{data_root}/sf0.01")
    got = estimates.approx_heavy_distributors(fact).toPandas().set_index("distributor_id")
    counts = fact.groupBy("distributor_id").count().toPandas().set_index("distributor_id")["count"]
    total = counts.sum()
    share = counts / total
    assert set(share[share >= 0.06].index) <= set(got.index)
    assert not set(share[share < 0.04].index) & set(got.index)
    assert ((got["est_lines"] - counts.reindex(got.index)).abs() <= 0.01 * total).all()


def test_propensity_is_calibrated(spark, data_root):
    build, _ = runs._build(spark, f"{data_root}/sf0.01")
    out = estimates.redemption_propensity_model(build.priced).toPandas()
    big = out[out["lines"] >= 1000]
    assert ((big["predicted_rate"] - big["observed_rate"]).abs() <= 0.03).all()
    assert out["predicted_rate"].between(0, 1).all()
    assert (out["auc"] >= 0.5).all()


def test_elasticity_matches_least_squares(spark, data_root):
    fact, _ = runs._fact(spark, f"{data_root}/sf0.01")
    got = estimates.price_elasticity_by_family(fact).toPandas().set_index("family")
    monthly = fact.groupBy("family", "year", "month").agg(
        F.sum("net_revenue").cast("double").alias("net"), F.sum("total_lenses").cast("double").alias("vol")).toPandas()
    for family, g in monthly.groupby("family"):
        x, y = np.log(g["net"] / g["vol"]), np.log(g["vol"])
        if len(g) >= 3 and x.max() > x.min():
            slope, intercept = np.polyfit(x, y, 1)
            assert np.isclose(got.loc[family, "elasticity"], slope, rtol=1e-6)
            assert np.isclose(got.loc[family, "intercept"], intercept, rtol=1e-6)
        else:
            assert pd.isna(got.loc[family, "elasticity"])
