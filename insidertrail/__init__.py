"""insidertrail: insider-transaction (ownership report) analytics on Spark.

Landed daily indexes, directory listings, ownership XML and market-index CSV
become a date-partitioned Parquet lake; amendments are resolved, filer errors
flagged, first purchases marked, and dashboard questions (net insider flow,
cluster buying, notable trades, issuer and owner histories) are answered as
DataFrame jobs, gated by data-quality checks.
"""

__version__ = "0.1.0"
