"""Access to the platform's stored tables.

Every table lives as ``<base>/<name>.parquet``. Readers return lazy
DataFrames, so filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "feed_lines"
LANDING_FILES = "landing_files"
INGEST_LOG = "ingest_log"
WATERMARKS = "watermarks"
LIST_LINES = "list_lines"
TASK_RUNS = "task_runs"
CHECK_RESULTS = "check_results"
INTERNET_SALES = "internet_sales"
SALES_REASONS = "sales_reasons"
CUBE_CUSTOMERS = "cube_customers"
CUBE_PRODUCTS = "cube_products"
TERRITORIES = "territories"
PROMOTIONS = "promotions"
CURRENCIES = "currencies"
BRONZE_FILES = "bronze_files"
SALES_DATA = "sales_data"


def append_run(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the log at ``path`` as one run, and return that run's rows only.

    Each run is a folder ``run_id=<id>`` of its own, so the log reads as one table
    with a ``run_id`` column while no run sees the rows of an earlier one.
    """
    folder = f"{path}/run_id={uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from the folder ``base``.

    Stored timestamps are UTC instants and every date derived from them is a
    UTC date, so the session zone is pinned to UTC before reading.
    """
    from lakeloom.session import prepare

    prepare(spark)
    return spark.read.parquet(table_path(base, name))


# Stored (compressed) input bytes per task for CPU-heavy parsing of small
# inputs; text lines expand about threefold when decoded.
SPREAD_BYTES_PER_TASK = 512 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes for plain scans)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than its size and the
    cluster's cores warrant (one small file in one row group, say), so the
    CPU-heavy parse after it runs in parallel. The target is one task per
    half MB of stored input, capped by the cores; inputs already split at least that
    finely are left as they are, so large scans add no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = min(cores, max(1, -(-estimated_bytes(df) // SPREAD_BYTES_PER_TASK)))
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
