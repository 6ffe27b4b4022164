"""Streams of file records from the source store.

A file record is (path, modification_time, content). Two stream sources
are offered: a folder of Parquet file-record batches (as the store's
manifests are kept), and raw files read with the ``binaryFile`` format.
Either way Spark's file-source checkpoint remembers which inputs were
consumed, so a restarted query skips none and repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_RECORD_SCHEMA = "path string, modification_time timestamp, content binary"


def file_record_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of file records from Parquet batches arriving in ``folder``."""
    reader = spark.readStream.schema(FILE_RECORD_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select("path", "modification_time", "content")


def raw_file_stream(spark: SparkSession, store_dir: str, glob: str = "*") -> DataFrame:
    """Stream of raw files under ``store_dir`` as file records.

    Paths are made relative to ``store_dir``. Spark's file listing ignores
    names that start with '_' or '.', so such files need the Parquet
    record source instead.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(store_dir)
    )
    prefix = store_dir.rstrip("/") + "/"
    relative = F.substr(F.regexp_replace("path", "^file:", ""), F.lit(len(prefix) + 1))
    return raw.select(relative.alias("path"), F.col("modificationTime").alias("modification_time"), "content")
