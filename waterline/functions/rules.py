"""Business rules expressed as Column expressions.

Thresholds are parameters; the defaults are the pricing team's policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterline.functions.numeric import col_, dec

# Concentration levels by Herfindahl-Hirschman index (0 to 10,000).
HHI_HIGH = 2500
HHI_MODERATE = 1500


def concentration_level(hhi: Column | str) -> Column:
    hhi = col_(hhi)
    return (F.when(hhi > HHI_HIGH, "HIGHLY CONCENTRATED")
            .when(hhi > HHI_MODERATE, "MODERATELY CONCENTRATED")
            .otherwise("COMPETITIVE"))


def price_position(avg_net: Column | str, benchmark: Column | str, band: str = "0.03",
                   neutral: str = "At Market") -> Column:
    """'Below Market' / 'Above Market' beyond +-band of the benchmark, else ``neutral``."""
    avg_net, benchmark = col_(avg_net), col_(benchmark)
    low = benchmark * (dec("1") - dec(band))
    high = benchmark * (dec("1") + dec(band))
    return (F.when(avg_net < low, "Below Market")
            .when(avg_net > high, "Above Market")
            .otherwise(neutral))


def recommendation(avg_net: Column | str, avg_margin: Column | str, benchmark: Column | str,
                   gap: str = "0.05", healthy_margin: str = "0.55", thin_margin: str = "0.45") -> Column:
    """First matching pricing recommendation code.

    PRICE_INCREASE: well below the benchmark with a healthy margin;
    ABOVE_MARKET: well above the benchmark; MARGIN_PRESSURE: thin margin;
    HOLD otherwise.  A NULL benchmark or margin fails the tests that use it.
    """
    avg_net, avg_margin, benchmark = col_(avg_net), col_(avg_margin), col_(benchmark)
    below = avg_net < benchmark * (dec("1") - dec(gap))
    above = avg_net > benchmark * (dec("1") + dec(gap))
    return (F.when(F.coalesce(below & (avg_margin > dec(healthy_margin)), F.lit(False)), "PRICE_INCREASE")
            .when(F.coalesce(above, F.lit(False)), "ABOVE_MARKET")
            .when(F.coalesce(avg_margin < dec(thin_margin), F.lit(False)), "MARGIN_PRESSURE")
            .otherwise("HOLD"))


MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_abbreviation(month: Column | str) -> Column:
    """English three-letter month name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), col_(month))
