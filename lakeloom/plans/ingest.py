"""File ingest jobs: list, digest, land, verify, audit, summarise, restart.

The source store is a table of file records (path, modification_time,
content). Landing writes the bytes with source path and digest into bronze
storage partitioned by landing date, re-reads what was written, and appends
one audit row per file. A rerun skips (path, digest) pairs already logged as
successful, so no file is landed twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import session
from lakeloom.functions.paths import landing_path
from lakeloom.operators import ingest
from lakeloom.operators.joins import join_in_place
from lakeloom.sources.tables import INGEST_LOG, LANDING_FILES, append_run, read_table

LOGICAL_TS = datetime(2026, 3, 15, 0, 0, tzinfo=timezone.utc)
RUN_TS = datetime(2026, 3, 15, 2, 0, tzinfo=timezone.utc)
PATH_NOW = datetime(2026, 3, 15, 14, 30, 45, tzinfo=timezone.utc)


class IngestFailed(RuntimeError):
    """Raised after all files are handled when at least one failed."""


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LANDING_FILES)


def new_file_listing(spark: SparkSession, base: str, logical_ts: datetime = LOGICAL_TS) -> DataFrame:
    """Every stored file modified at or after the logical date, whatever its name."""
    return ingest.modified_since(_files(spark, base), logical_ts).select("path", "modification_time")


def file_checksums(spark: SparkSession, base: str) -> DataFrame:
    """Byte size and SHA-256 of every stored file."""
    return ingest.with_digest(_files(spark, base)).select("path", "size_bytes", "checksum_sha256")


def landing_paths(spark: SparkSession, base: str, now: datetime = PATH_NOW) -> DataFrame:
    """Dated landing path of every stored file for the ingest time ``now``."""
    return _files(spark, base).select("path", landing_path(F.col("path"), now).alias("landing_path"))


def file_ingest_state(spark: SparkSession, base: str) -> DataFrame:
    """Restart state of every stored file against the ingest log."""
    return ingest.ingest_state(_files(spark, base), read_table(spark, base, INGEST_LOG))


def land_files(
    spark: SparkSession,
    files: DataFrame,
    log: DataFrame,
    run_ts: datetime,
    out: str,
    fail_on_error: bool = True,
) -> DataFrame:
    """Land ``files`` not yet successfully logged; return this run's audit rows.

    File bytes never cross a shuffle. Digests are computed where the bytes
    are read, and every join (against the log and against copies already
    stored) works on narrow (path, digest) rows. The manifest, in slices small
    enough to broadcast, then fetches the bytes of the files to land, which are
    appended to ``out/bronze_files`` by landing date. Verification
    re-reads only the landing-date partitions that can hold this run's
    copies. One audit row per file is appended to ``out/ingest_audit``; the
    run raises at the end if any file failed.
    """
    storage = f"{out}/bronze_files"
    audit_log = f"{out}/ingest_audit"
    run_dir = f"{out}/_runs/{uuid.uuid4().hex[:12]}"
    prior = _existing(spark, audit_log)
    if prior is not None:
        shared = [c for c in ingest.AUDIT_COLUMNS if c in log.columns]
        log = log.select(*shared).unionByName(prior.select(*shared))

    digests = ingest.with_digest(files).select("path", "checksum_sha256", "size_bytes")
    todo = ingest.not_yet_landed(digests, log)
    todo.select("path", "checksum_sha256", "size_bytes", landing_path(F.col("path"), run_ts).alias("bronze_path")).write.parquet(
        f"{run_dir}/manifest"
    )
    manifest = spark.read.parquet(f"{run_dir}/manifest")
    keys = manifest.select(F.col("path").alias("source_path"), "checksum_sha256")

    stored = _existing(spark, storage)
    to_store = keys
    dates = {run_ts.astimezone(timezone.utc).date()}
    if stored is not None:
        have = stored.select("source_path", "checksum_sha256", "landing_date")
        already = have.join(keys, ["source_path", "checksum_sha256"], "left_semi")
        dates |= {r[0] for r in already.select("landing_date").distinct().collect()}  # a few days at most
        to_store = keys.join(have.select("source_path", "checksum_sha256"), ["source_path", "checksum_sha256"], "left_anti")

    # A file that changed since its digest was taken is stored as it is now;
    # its copy then fails verification against the manifest digest.
    wanted = to_store.select(F.col("source_path").alias("path"), F.col("checksum_sha256").alias("_manifest_digest"))
    fetched = ingest.with_digest(join_in_place(files, wanted, ["path"]))
    records = ingest.landing_records(
        fetched.withColumn("checksum_sha256", F.col("_manifest_digest")).drop("_manifest_digest"), run_ts
    )
    records.write.mode("append").partitionBy("landing_date").parquet(storage)

    # The schema is given, since a run without new files may have stored none.
    copies = spark.read.schema(records.schema).parquet(storage).where(F.col("landing_date").isin(sorted(dates)))
    copies = join_in_place(copies, keys, ["source_path", "checksum_sha256"], "left_semi")
    # Digests first, so a copy stored twice by an interrupted run is
    # de-duplicated as a narrow row rather than by moving its bytes.
    copy_digests = copies.select(
        F.col("source_path").alias("path"), ingest.sha256_hex(F.col("content")).alias("copy_checksum")
    ).dropDuplicates(["path", "copy_checksum"])
    verified = ingest.verify_digests(manifest.select("path", "checksum_sha256"), copy_digests).join(
        manifest.select("path", "bronze_path", "size_bytes", "checksum_sha256"), "path"
    )
    audit = ingest.audit_rows(verified.drop("source_checksum"), run_ts)
    audit.write.parquet(f"{run_dir}/audit")
    this_run = spark.read.parquet(f"{run_dir}/audit")
    this_run.write.mode("append").parquet(audit_log)
    if fail_on_error:
        raise_if_failed(this_run, audit_log)
    return this_run


def raise_if_failed(audit: DataFrame, audit_log: str) -> None:
    """Raise with the number of failed files and the place where all are listed."""
    failed = audit.where(F.col("status") == ingest.STATUS_FAILED).count()
    if failed:
        raise IngestFailed(f"{failed} files failed to land; {audit_log} lists each with its error")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def bronze_file_ingest(
    spark: SparkSession,
    base: str,
    logical_ts: datetime = LOGICAL_TS,
    run_ts: datetime = RUN_TS,
    out: str | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Land every file modified since the logical date and return its audit rows.
    The run's summary is stored beside them before any failure is raised."""
    out = out or session.new_run_dir(spark, "bronze_file_ingest")
    files = ingest.modified_since(_files(spark, base), logical_ts)
    audit = land_files(spark, files, read_table(spark, base, INGEST_LOG), run_ts, out, fail_on_error=False)
    append_run(ingest.run_summary(audit), f"{out}/ingest_summary")
    if fail_on_error:
        raise_if_failed(audit, f"{out}/ingest_audit")
    return audit


def ingest_summary(
    spark: SparkSession,
    base: str,
    logical_ts: datetime = LOGICAL_TS,
    run_ts: datetime = RUN_TS,
    out: str | None = None,
) -> DataFrame:
    """One summary row for an ingest run: files, bytes and sorted failed names;
    zeros when nothing was new. Raises, after storing the row, when files failed."""
    return ingest.run_summary(bronze_file_ingest(spark, base, logical_ts, run_ts, out))


def bronze_line_load(
    spark: SparkSession, base: str, run_ts: datetime = RUN_TS, header: bool = False, out: str | None = None
) -> DataFrame:
    """Turn feed files into numbered bronze lines and append them to the bronze table.
    Files whose lines are there already are skipped, so a rerun adds nothing."""
    out = out or session.new_run_dir(spark, "bronze_line_load")
    files = _files(spark, base).where(ingest.is_feed_file(F.col("path")))
    table = f"{out}/raw_sales_records"
    loaded = _existing(spark, table)
    if loaded is not None:
        files = files.join(loaded.select(F.col("_source_file").alias("path")).distinct(), "path", "left_anti")
    lines = ingest.file_lines(files, F.lit(run_ts).cast("timestamp"), header)
    lines.write.mode("append").parquet(table)
    return spark.read.schema(lines.schema).parquet(table)
