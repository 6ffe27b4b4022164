"""lakeloom: a PySpark library for a retail sales data platform.

It lands raw feed files with checksums and an audit trail, cleanses bronze
lines into a validated silver table, builds a star schema with hashed
surrogate keys, enforces data-quality checks, loads incrementally against
high-water marks, and answers OLAP questions over a sales cube.

Every job is a composition of DataFrame operations so Catalyst plans it and
Spark runs it in parallel; see ``lakeloom.plans`` for the runnable jobs.
"""

__version__ = "0.1.0"
