"""shoplake: a PySpark warehouse and report library for an online shop's event log.

The library turns monthly event tables, raw landing files and a product catalogue
into a cleaned, enriched event table, and computes the shop's reports from it.
Every operator is a function from DataFrames to a DataFrame, so the whole chain
stays one lazy Spark plan until something is written or collected.

Layout:

- ``sources``: table readers, the CSV landing-line parser, written tables.
- ``operators``: conforming, merging, cleaning, catalogue consolidation, enrichment.
- ``functions``: column expressions and the distributed exact quantile.
- ``plans``: whole jobs and reports of ``(spark, folder)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
