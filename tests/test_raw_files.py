"""Single named files: written from rows, and landed block by block."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from lakeloom.plans.legacy import legacy_csv_copy
from lakeloom.sources import raw_files


def content(folder):
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file()}


def test_legacy_copies_are_files_equal_to_their_sources(spark, odd, tmp_path):
    for _ in range(2):
        copies = {r["path"]: r["status"] for r in legacy_csv_copy(spark, odd, out=str(tmp_path)).collect()}
    sources = spark.read.parquet(f"{odd}/landing_files.parquet").where("path like 'legacy/%'").collect()
    expected = {r["path"]: bytes(r["content"]) for r in sources if copies[r["path"]] == "copied"}
    assert content(tmp_path / "legacy_copies") == expected != {}


def test_a_failed_task_leaves_no_file(spark, tmp_path):
    rows = [("a/1.csv", bytearray(b"new")), ("2.csv", None), ("b.csv", bytearray(b"x"))]
    files = spark.createDataFrame(rows, "path string, content binary").repartition(3)
    raw_files.write_named_files(files.where("path <> 'b.csv'"), str(tmp_path))
    assert content(tmp_path) == {"a/1.csv": b"new", "2.csv": b""}
    broken = files.withColumn("content", F.when(F.col("path") == "b.csv", F.raise_error(F.lit("unreadable")).cast("binary")).otherwise(F.lit(b"other")))
    with pytest.raises(Exception, match="unreadable"):
        raw_files.write_named_files(broken, str(tmp_path))
    with pytest.raises(Exception, match="not a path below"):
        raw_files.write_named_files(files.withColumn("path", F.lit("../out.csv")), str(tmp_path))
    assert content(tmp_path) == {"a/1.csv": b"new", "2.csv": b""} and sorted(os.listdir(tmp_path)) == ["2.csv", "a"]


def test_files_are_landed_block_by_block(spark, tmp_path, monkeypatch):
    store, bronze = tmp_path / "store", tmp_path / "bronze"
    (store / "in").mkdir(parents=True)
    made = {"in/large file.csv": os.urandom(20_000_001), "empty.csv": b"", "é.csv": b"line\r\n"}
    for name, data in made.items():
        (store / name).write_bytes(data)
    files = raw_files.stored_files(spark, str(store)).persist()
    assert {r["path"]: r["size_bytes"] for r in files.collect()} == {name: len(data) for name, data in made.items() if data}
    missing = spark.createDataFrame([(f"{store}/gone.csv", "gone.csv"), (f"{store}/empty.csv", "2026/empty.csv")], "uri string, landing_path string")
    wanted = files.select("uri", F.concat(F.lit("2026/"), "path").alias("landing_path")).unionByName(missing)
    for _ in range(2):
        found = {r["landing_path"]: r for r in raw_files.land_in_blocks(wanted, str(bronze)).collect()}
        assert found["gone.csv"]["status"] == "failed" and "gone.csv" in found["gone.csv"]["error"]
        for name, data in made.items():
            row = found[f"2026/{name}"]
            assert (row["status"], row["size_bytes"], row["checksum_sha256"]) == ("landed", len(data), hashlib.sha256(data).hexdigest())
        assert content(bronze) == {f"2026/{name}": data for name, data in made.items()}
