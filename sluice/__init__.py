"""sluice: enrich tables and streams with changing reference data on Apache Spark.

Facts (order lines, shop events) are joined to the version of each dimension record
(user, item) that was current when the fact arrived.  The same DataFrame functions
serve batch backfills; ``sluice.streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["schemas"]
