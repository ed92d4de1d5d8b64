"""Parsing of exported list text such as ``['Aquavia', 'Lumora']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_quote_pair(c: Column) -> Column:
    """Remove one pair of matching surrounding single or double quotes."""
    quoted = (F.length(c) >= 2) & (
        (c.startswith("'") & c.endswith("'")) | (c.startswith('"') & c.endswith('"')))
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def trim_space(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_list_text(c: Column) -> Column:
    """Turn list text into an array of names, in written order.

    Outer brackets are removed, the rest is split on commas, each element is
    trimmed and loses one pair of matching quotes; empty elements are dropped.
    """
    body = F.regexp_replace(trim_space(c), r"^\[|\]$", "")
    parts = F.transform(F.split(body, ","), lambda p: strip_one_quote_pair(trim_space(p)))
    return F.filter(parts, lambda p: F.length(p) > 0)
