"""Landing raw files into bronze storage with checksums and an audit trail.

A file record is (path, modification_time, content). Digests are computed
where the bytes are; every comparison after that works on (path, digest)
pairs, so shuffles never carry file contents.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.paths import base_name, landing_path

STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
AUDIT_COLUMNS = [
    "source_filename",
    "bronze_path",
    "file_size_bytes",
    "checksum_sha256",
    "ingested_at",
    "status",
    "error_message",
]


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of raw bytes."""
    return F.sha2(content, 256)


def with_digest(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``checksum_sha256`` computed from ``content``."""
    return files.withColumn("size_bytes", F.length("content").cast("bigint")).withColumn(
        "checksum_sha256", sha256_hex(F.col("content"))
    )


def modified_since(files: DataFrame, logical_ts: datetime) -> DataFrame:
    """Files modified at or after ``logical_ts`` (the boundary is included)."""
    return files.where(F.col("modification_time") >= F.lit(logical_ts).cast("timestamp"))


def successful_landings(log: DataFrame) -> DataFrame:
    """(source_filename, checksum_sha256) pairs logged with status exactly 'success'."""
    return log.where(F.col("status") == STATUS_SUCCESS).select("source_filename", "checksum_sha256").distinct()


def not_yet_landed(files: DataFrame, log: DataFrame) -> DataFrame:
    """Digest-carrying files without a successful log row for the same path and digest."""
    done = successful_landings(log)
    cond = (files["path"] == done["source_filename"]) & (files["checksum_sha256"] == done["checksum_sha256"])
    return files.join(done, cond, "left_anti")


# Columns of the stored files, partitioned by landing date.
LANDED_SCHEMA = (
    "source_path string, bronze_path string, checksum_sha256 string, size_bytes bigint, content binary, "
    "landed_at timestamp, landing_date date"
)


def landing_records(files: DataFrame, run_ts: datetime) -> DataFrame:
    """Rows to store in bronze: bytes, source path, digest and dated landing path."""
    return files.select(
        F.col("path").alias("source_path"),
        landing_path(F.col("path"), run_ts).alias("bronze_path"),
        "checksum_sha256",
        "size_bytes",
        "content",
        F.lit(run_ts).cast("timestamp").alias("landed_at"),
        F.to_date(F.lit(run_ts).cast("timestamp")).alias("landing_date"),
    )


def verify_copies(manifest: DataFrame, copies: DataFrame) -> DataFrame:
    """Compare each source digest with its stored copy's recomputed digest.

    ``manifest`` has (path, checksum_sha256); ``copies`` has (path, content).
    Returns (path, source_checksum, copy_checksum, status) with status
    'verified', 'mismatch' or 'missing'.
    """
    digests = copies.select("path", sha256_hex(F.col("content")).alias("copy_checksum"))
    return verify_digests(manifest, digests)


def verify_digests(manifest: DataFrame, copy_digests: DataFrame) -> DataFrame:
    """``verify_copies`` on already computed copy digests (path, copy_checksum)."""
    copy_digests = copy_digests.select(F.col("path").alias("_copy_path"), "copy_checksum")
    joined = manifest.join(copy_digests, manifest["path"] == copy_digests["_copy_path"], "left")
    return joined.select(
        "path",
        F.col("checksum_sha256").alias("source_checksum"),
        "copy_checksum",
        F.when(F.col("_copy_path").isNull(), F.lit("missing"))
        .when(F.col("copy_checksum") == F.col("checksum_sha256"), F.lit("verified"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


def audit_rows(verified: DataFrame, run_ts: datetime) -> DataFrame:
    """One audit row per handled file from (path, bronze_path, size_bytes,
    checksum_sha256, status) where status is 'verified', 'mismatch' or 'missing'."""
    ok = F.col("status") == F.lit("verified")
    return verified.select(
        F.col("path").alias("source_filename"),
        "bronze_path",
        F.col("size_bytes").alias("file_size_bytes"),
        "checksum_sha256",
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
        F.when(ok, F.lit(STATUS_SUCCESS)).otherwise(F.lit(STATUS_FAILED)).alias("status"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("status") == "missing", F.lit("stored copy not found"))
        .otherwise(F.lit("checksum mismatch after copy"))
        .alias("error_message"),
    )


def run_summary(audit: DataFrame) -> DataFrame:
    """Exactly one row: files processed, bytes copied, sorted failed names."""
    return audit.agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.coalesce(F.sum(F.when(F.col("status") == STATUS_SUCCESS, F.col("file_size_bytes"))), F.lit(0))
        .cast("bigint")
        .alias("total_bytes"),
        F.sort_array(F.collect_list(F.when(F.col("status") == STATUS_FAILED, F.col("source_filename")))).alias(
            "failed_files"
        ),
    )


def ingest_state(files: DataFrame, log: DataFrame) -> DataFrame:
    """Restart state per stored file: done, changed, retry or new.

    The log is first reduced to one row per (path, digest, status) with its
    latest attempt, so a file with a long history of attempts meets the file
    list as a handful of rows; the join then compares digests.
    """
    digests = with_digest(files).select("path", "checksum_sha256")
    entries = log.groupBy(
        F.col("source_filename").alias("path"), F.col("checksum_sha256").alias("_logged"), "status"
    ).agg(F.max("ingested_at").alias("_last"))
    joined = digests.join(entries.withColumn("_matched", F.lit(True)), "path", "left")
    success = F.col("status") == STATUS_SUCCESS
    per_file = joined.groupBy("path", "checksum_sha256").agg(
        F.max(F.coalesce(success & (F.col("_logged") == F.col("checksum_sha256")), F.lit(False))).alias("_done"),
        F.max(F.coalesce(success, F.lit(False))).alias("_success"),
        F.count("_matched").alias("_any"),
        F.max("_last").alias("last_attempt_at"),
    )
    return per_file.select(
        "path",
        "checksum_sha256",
        F.when(F.col("_done"), F.lit("done"))
        .when(F.col("_success"), F.lit("changed"))
        .when(F.col("_any") > 0, F.lit("retry"))
        .otherwise(F.lit("new"))
        .alias("state"),
        "last_attempt_at",
    )


def is_feed_file(path: Column) -> Column:
    """Feed files: under 'source/', ending '.csv', last segment not hidden."""
    name = base_name(path)
    return path.startswith("source/") & path.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def file_lines(files: DataFrame, ingested_at: Column, header: bool = False) -> DataFrame:
    """Bronze lines of feed files: UTF-8 text (invalid bytes become U+FFFD)
    split at LF, one CR before the LF removed, numbered from 1 per file.

    A final line without terminator counts; the empty rest after a final LF
    does not, so an empty file gives no rows. With ``header`` line 1 is
    dropped and the others keep their physical numbers.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    parts = files.select(
        F.col("path").alias("_source_file"),
        ingested_at.alias("_ingested_at"),
        F.split(text, "\n", -1).alias("_parts"),
    )
    exploded = parts.select("_source_file", "_ingested_at", "_parts", F.posexplode("_parts").alias("_pos", "_line"))
    last = F.size("_parts") - 1
    kept = exploded.where(~((F.col("_pos") == last) & (F.col("_line") == "")))
    if header:
        kept = kept.where(F.col("_pos") > 0)
    return kept.select(
        "_source_file",
        "_ingested_at",
        (F.col("_pos") + 1).cast("bigint").alias("_row_number"),
        F.when(F.col("_pos") < last, F.regexp_replace("_line", r"\r\z", ""))
        .otherwise(F.col("_line"))
        .alias("raw_line"),
    )
