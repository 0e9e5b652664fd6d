"""starmart: star-schema sales analytics for a music store, built on Spark DataFrames.

The package loads store sources (typed tables and raw CSV deliveries), builds a
star schema (date, time, employee, customer and track dimensions plus a sales
fact), and answers ranking, distribution, data-quality and customer reports.
Every job is a lazy DataFrame plan, so Catalyst and adaptive execution choose
the physical strategy on whatever cluster runs it.

Layout:
    sources/    reading source tables, tolerant CSV line loading, catalog writes
    functions/  column expressions (bands, weekday names, date keys, ...)
    operators/  reusable relational building blocks (dense keys, lookups, top-k,
                graph and basket operators)
    plans/      the star builds, reports and analytic jobs
    streaming/  Structured Streaming ingestion of the landing area
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
