"""Spark-native analytics for the service costs and rental income of a vehicle fleet.

The package reads a car-rental star schema (two facts, three dimensions), cleans it into
service, income and calendar marts, and computes the fleet service report: yearly and monthly
cost trends, cost as a share of income, breakdowns by producer, model and fuel type, and
per-car rankings. Every computation is a DataFrame transformation that Catalyst plans and
executors run; nothing passes through the driver except small, bounded lookups.

Layout:

* ``sources``   – reading the warehouse tables (Parquet or JDBC) with declared schemas, writing datasets
* ``functions`` – column expressions: R-style rounding, guarded division, NULL-strict sums, text cleaning
* ``operators`` – reusable table operators: skew-aware dimension joins, exact medians, ordering, stacking
* ``plans``     – the marts and report queries built from those pieces
* ``streaming`` – incremental versions of the service mart and its aggregates
* ``jobs``      – one entry point per report query taking ``(spark, tables_dir, ...)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
