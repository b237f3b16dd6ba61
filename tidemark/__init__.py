"""tidemark: change-data-capture and dimensional modelling on Spark.

The library turns a database change feed and annual API extracts into checked,
analysis-ready tables: current-state replicas, change histories, staged tables,
dimensions, facts, wide reporting tables and data-quality reports.

Subpackages
-----------
functions   Column-level helpers (surrogate keys, safe parsing, labels).
sources     Readers for the landed tables, bulk loads, API pages and landing rules.
operators   Table-in, table-out building blocks (CDC, incremental loads, skew-safe
            sequence scans, quality checks, graph components, statistics).
plans       The staging and mart models and the analytic reports built from them.
streaming   Structured Streaming jobs that keep the tables current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
