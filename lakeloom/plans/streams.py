"""Streaming jobs over the source store table, run to completion.

The store table is read as a stream of file records; each query drains all
available input (``availableNow``) and its checkpoint makes a rerun pick up
only what arrived since.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeloom import session
from lakeloom.plans import sales
from lakeloom.sources.tables import INGEST_LOG, LANDING_FILES, read_table, table_path
from lakeloom.streaming import landing, silver
from lakeloom.streaming.files import file_record_stream

RUN_TS = datetime(2026, 3, 15, 2, 0, tzinfo=timezone.utc)


def _store_stream(spark: SparkSession, base: str) -> DataFrame:
    read_table(spark, base, LANDING_FILES)  # pins the session zone
    # The table may be one file or a folder of them. Spark streams a single file only if it is named by a pattern.
    path = table_path(base, LANDING_FILES)
    return file_record_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_file_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land every stored file once through a checkpointed stream; return the audit rows."""
    out = out or session.new_run_dir(spark, "stream_file_landing")
    query = landing.start_landing(
        _store_stream(spark, base), read_table(spark, base, INGEST_LOG), out, f"{out}/_checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    return landing.landed_audit(spark, out).select(
        "source_filename", "bronze_path", "file_size_bytes", "checksum_sha256", "ingested_at", "status"
    )


def stream_file_ingest(spark: SparkSession, base: str, run_ts: datetime = RUN_TS, out: str | None = None) -> DataFrame:
    """Silver from bronze lines, then streamed feed files upserted into it."""
    out = out or session.new_run_dir(spark, "stream_file_ingest")
    silver.seed_state(sales.bronze(spark, base), out)
    query = silver.start_silver_stream(_store_stream(spark, base), out, f"{out}/_checkpoint", run_ts, {"availableNow": True})
    query.awaitTermination()
    return silver.published_silver(spark, out, run_ts)
