"""Files on a file system or object store, read and written with Spark's own
data sources.

``read_store`` lists a folder recursively as file records; ``read_delimited``
reads legacy-style delimited text with a fixed all-string layout and checks
field counts and widths; ``write_delimited`` writes rows back without any
quoting or trimming, so a well-formed file round-trips byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeloom.operators.legacy import FIELD_WIDTH, enable_legacy_charsets

# Reader and writer options for delimited text with no quoting at all.
NO_QUOTING = {"quote": "\u0000", "escape": "\u0000"}


def read_store(spark: SparkSession, store_dir: str, glob: str = "*") -> DataFrame:
    """Every file under ``store_dir`` (recursively) as (path, modification_time,
    content), with paths relative to ``store_dir``. Spark's listing skips
    names starting with '_' or '.'."""
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(store_dir)
    )
    prefix = store_dir.rstrip("/") + "/"
    relative = F.substr(F.regexp_replace("path", "^file:", ""), F.lit(len(prefix) + 1))
    return raw.select(relative.alias("path"), F.col("modificationTime").alias("modification_time"), "content")


def string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    columns: list[str],
    encoding: str = "windows-1252",
    width: int = FIELD_WIDTH,
    line_sep: str = "\r\n",
) -> DataFrame:
    """Read delimited files with a header and ``columns`` string fields.

    Quotes mean nothing and empty fields stay ''. Every row is checked: a
    row with a different field count or a field wider than ``width`` makes
    the read fail when the rows are evaluated, as a typed-width load does.
    """
    enable_legacy_charsets(spark)
    corrupt = "_corrupt_record"
    schema = StructType(string_schema(columns).fields + [StructField(corrupt, StringType(), True)])
    rows = (
        spark.read.schema(schema)
        .options(header=True, encoding=encoding, lineSep=line_sep, mode="PERMISSIVE",
                 columnNameOfCorruptRecord=corrupt, ignoreLeadingWhiteSpace=False,
                 ignoreTrailingWhiteSpace=False, nullValue="\u0000", emptyValue="", **NO_QUOTING)
        .csv(paths)
    )
    too_wide = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in columns]) > width
    bad = F.col(corrupt).isNotNull() | too_wide
    checked = rows.select(
        *[F.col(c) for c in columns],
        F.when(bad, F.raise_error(F.concat(F.lit("bad delimited row: "), F.coalesce(F.col(corrupt), F.concat_ws(",", *columns)))))
        .alias("_check"),
    )
    return checked.where(F.col("_check").isNull()).select(*columns).fillna("")


def write_delimited(rows: DataFrame, path: str, encoding: str = "windows-1252", line_sep: str = "\r\n") -> None:
    """Write rows with a header, overwriting ``path``: no quoting, no trimming,
    empty strings written as nothing."""
    enable_legacy_charsets(rows.sparkSession)
    rows.write.mode("overwrite").options(
        header=True, encoding=encoding, lineSep=line_sep, emptyValue="", nullValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **NO_QUOTING
    ).csv(path)


def read_reference_list(spark: SparkSession, path: str) -> DataFrame:
    """A two-column ``id,name`` list with a header line, which is left out; both columns are text. The
    file is read whole, since a list is small and only its first line is the header."""
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\r?\n")).alias("_no", "line"))
    return lines.where("_no > 0 and line <> ''").select(F.substring_index("line", ",", 1).alias("id"), F.expr("substr(line, instr(line, ',') + 1)").alias("name"))


def numbered_lines(spark: SparkSession, paths: str | list[str], ingested_at: F.Column, header: bool = False) -> DataFrame:
    """Bronze lines of text files with their physical line numbers, without
    reading any file in one task.

    Files are read with Spark's text source split at LF only, so large files
    are cut into blocks read in parallel. Within a block, lines keep their
    order through ``monotonically_increasing_id``; per-block line counts
    (one row per block) give each block's offset in its file. One CR before
    an LF is removed, text is made valid UTF-8, and with ``header`` line 1 of
    each file is dropped. The text source cannot tell whether a file's last
    line ended with LF, so a CR ending an unterminated last line is removed
    too. Spark's listing skips names starting with '_' or '.'.
    """
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("_line"),
    )
    from lakeloom.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    raw = raw.checkpoint(eager=True)  # ids must be identical for both passes below
    counts = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["_file", "_block"]).select(
        "_file", "_size", "_line", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("_row_number")
    )
    if header:
        numbered = numbered.where(F.col("_row_number") > 1)
    return numbered.select(
        F.col("_file").alias("_source_file"),
        ingested_at.alias("_ingested_at"),
        F.col("_row_number").cast("bigint").alias("_row_number"),
        F.make_valid_utf8(F.regexp_replace("_line", r"\r\z", "")).alias("raw_line"),
    )
