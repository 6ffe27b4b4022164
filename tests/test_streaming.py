"""Streaming jobs: results independent of micro-batch boundaries and restarts."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakeloom.operators import cleanse
from lakeloom.operators.ingest import file_lines, is_feed_file
from lakeloom.plans import sales, streams
from lakeloom.sources.tables import INGEST_LOG, LANDING_FILES, read_table
from lakeloom.streaming import landing, silver
from lakeloom.streaming.files import file_record_stream

RUN_TS = datetime(2026, 3, 15, 2, tzinfo=timezone.utc)


def split_store(spark, base, folder, parts):
    """Write the store table as ``parts`` Parquet batches into ``folder``."""
    files = read_table(spark, base, LANDING_FILES).select("path", "modification_time", "content")
    with_part = files.withColumn("_p", F.abs(F.xxhash64("path")) % parts)
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/batch_{p}")


def expected_silver(spark, base):
    store = read_table(spark, base, LANDING_FILES)
    lines = file_lines(store.where(is_feed_file(F.col("path"))), F.col("modification_time"))
    return sales.silver_from_bronze(sales.bronze(spark, base).unionByName(lines), RUN_TS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_stream_matches_batch_over_all_lines(spark, odd, tmp_path):
    src = str(tmp_path / "store")
    split_store(spark, odd, src, 3)
    out = str(tmp_path / "out")
    silver.seed_state(sales.bronze(spark, odd), out)
    # One file per micro-batch, and a stop/restart between two runs.
    stream = file_record_stream(spark, src + "/*", glob="*.parquet", max_files_per_trigger=1)
    q = silver.start_silver_stream(stream, out, str(tmp_path / "ckpt"), RUN_TS, {"availableNow": True})
    q.awaitTermination()
    q = silver.start_silver_stream(stream, out, str(tmp_path / "ckpt"), RUN_TS, {"availableNow": True})
    q.awaitTermination()
    assert rows(silver.published_silver(spark, out, RUN_TS)) == rows(expected_silver(spark, odd))
    home = silver.streamed_tables(spark, out)
    streamed_ids = expected_silver(spark, odd).where("_source_file like 'source/%'").count()
    deltas = home.current().folders[silver.STREAMED][1:]
    assert 0 < sum(spark.read.parquet(f"{out}/{folder}").count() for folder in deltas) <= 2 * streamed_ids  # own rows only
    position = home.current().position
    silver.upsert_batch(read_table(spark, odd, LANDING_FILES), 99, out, RUN_TS)  # a replay
    assert home.current().position == position
    rejects = spark.read.parquet(f"{out}/silver_rejection_log").where("batch_id <> 99")
    store = read_table(spark, odd, LANDING_FILES)
    streamed = file_lines(store.where(is_feed_file(F.col("path"))), F.col("modification_time"))
    assert rejects.count() == cleanse.rejected_rows(cleanse.classify(streamed), RUN_TS).count()


def test_stream_over_nothing_valid_adds_nothing(spark, odd, tmp_path):
    out = str(tmp_path)
    silver.seed_state(sales.bronze(spark, odd).where("false"), out)
    junk = spark.createDataFrame([("source/a/2026/03/a.csv", RUN_TS, bytearray(b"x,y\r\n\r\n"))], "path string, modification_time timestamp, content binary")
    silver.upsert_batch(junk, 0, out, RUN_TS)
    assert silver.published_silver(spark, out, RUN_TS).count() == 0
    assert spark.read.parquet(f"{out}/silver_rejection_log").count() == 2


def test_landing_stream_restart_lands_each_file_once(spark, odd, tmp_path):
    src = str(tmp_path / "store")
    split_store(spark, odd, src + "_all", 2)
    files = spark.read.parquet(src + "_all/batch_0")
    files.write.parquet(f"{src}/first")
    log = read_table(spark, odd, INGEST_LOG)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = file_record_stream(spark, src + "/*", glob="*.parquet")
    landing.start_landing(stream, log, out, ckpt, {"availableNow": True}).awaitTermination()
    first = landing.landed_audit(spark, out).count()
    # The second batch repeats every file of the first one plus new ones.
    spark.read.parquet(src + "_all/batch_0").unionByName(spark.read.parquet(src + "_all/batch_1")).write.parquet(f"{src}/second")
    landing.start_landing(stream, log, out, ckpt, {"availableNow": True}).awaitTermination()
    audit = landing.landed_audit(spark, out)
    per_file = audit.groupBy("source_filename", "checksum_sha256").count()
    assert per_file.where("count > 1").count() == 0
    assert audit.count() >= first
    done = log.where("status = 'success'").select(F.col("source_filename").alias("p"), F.col("checksum_sha256").alias("c"))
    all_files = read_table(spark, odd, LANDING_FILES).select(F.col("path").alias("p"), F.sha2("content", 256).alias("c"))
    expected = all_files.join(done, ["p", "c"], "left_anti").count()
    assert audit.count() == expected


def test_store_table_kept_as_a_folder_of_files(spark, odd, tmp_path):
    store = read_table(spark, odd, LANDING_FILES)
    store.repartition(3).write.parquet(str(tmp_path / f"{LANDING_FILES}.parquet"))
    read_table(spark, odd, INGEST_LOG).write.parquet(str(tmp_path / f"{INGEST_LOG}.parquet"))
    columns = ["source_filename", "file_size_bytes", "checksum_sha256", "status"]
    found = [rows(streams.stream_file_landing(spark, base).select(*columns)) for base in (str(tmp_path), odd)]
    assert found[0] == found[1] != []
