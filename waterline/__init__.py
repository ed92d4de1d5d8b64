"""waterline: pricing, rebate and sales-channel analytics on Spark.

Raw distributor order lines are resolved to one current version per line,
validated, priced from list to net, attributed to the first covering rebate
campaign and written as a fact table.  Reports, dashboard tables, streaming
jobs and approximate summaries are DataFrame functions over that fact.
"""

__all__ = ["schemas", "session"]
