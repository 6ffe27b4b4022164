"""File landing, verification, restart state and line numbering.

File contents, digests and log rows are made up for the tests, including
deliberately invalid UTF-8 bytes.
"""

import hashlib

from pyspark.sql import functions as F
from lakeloom.operators import ingest
from lakeloom.plans.ingest import land_files
from tests.helpers import ts, utc

FILES = "path string, modification_time timestamp, content binary"
LOG = (
    "id long, source_filename string, bronze_path string, file_size_bytes long, checksum_sha256 string, "
    "ingested_at timestamp, status string, error_message string"
)


def test_listing_includes_the_boundary(spark):
    files = spark.createDataFrame(
        [("d14", ts(2024, 1, 14, 23, 59), b""), ("d15", ts(2024, 1, 15), b""), ("d16", ts(2024, 1, 16), b"")], FILES
    )
    got = sorted(r["path"] for r in ingest.modified_since(files, ts(2024, 1, 15)).collect())
    assert got == ["d15", "d16"]


def test_verify_flags_mismatch_and_missing(spark):
    manifest = spark.createDataFrame(
        [("a", hashlib.sha256(b"abc").hexdigest()), ("b", hashlib.sha256(b"xyz").hexdigest()), ("c", "00")],
        "path string, checksum_sha256 string",
    )
    copies = spark.createDataFrame([("a", bytearray(b"abc")), ("b", bytearray(b"xy"))], "path string, content binary")
    got = {r["path"]: r["status"] for r in ingest.verify_copies(manifest, copies).collect()}
    assert got == {"a": "verified", "b": "mismatch", "c": "missing"}


def test_rerun_lands_nothing_twice(spark, tmp_path):
    files = spark.createDataFrame(
        [("source/s/a.csv", ts(2026, 3, 15), bytearray(b"x,y\r\n")), ("source/s/_b.csv", ts(2026, 3, 16), bytearray(b""))],
        FILES,
    )
    log = spark.createDataFrame([], LOG)
    out = str(tmp_path)
    first = land_files(spark, files, log, ts(2026, 3, 15, 2), out)
    assert sorted(r["status"] for r in first.collect()) == ["success", "success"]
    second = land_files(spark, files, log, ts(2026, 3, 16, 2), out)
    assert second.count() == 0
    assert spark.read.parquet(f"{out}/bronze_files").count() == 2


def test_ingest_state_classes(spark):
    files = spark.createDataFrame(
        [("a", ts(2026, 1, 1), bytearray(b"1")), ("b", ts(2026, 1, 1), bytearray(b"2")),
         ("c", ts(2026, 1, 1), bytearray(b"3")), ("d", ts(2026, 1, 1), bytearray(b"4"))],
        FILES,
    )
    h = lambda b: hashlib.sha256(b).hexdigest()
    log = spark.createDataFrame(
        [
            (1, "a", None, 1, h(b"1"), ts(2026, 1, 2), "success", None),
            (2, "b", None, 1, h(b"old"), ts(2026, 1, 2), "success", None),
            (3, "c", None, None, None, ts(2026, 1, 3), "failed", "boom"),
            (4, "c", None, None, None, ts(2026, 1, 4), None, None),
        ],
        LOG,
    )
    got = {r["path"]: (r["state"], r["last_attempt_at"]) for r in ingest.ingest_state(files, log).collect()}
    assert got["a"][0] == "done" and got["b"][0] == "changed" and got["c"][0] == "retry" and got["d"] == ("new", None)
    assert utc(got["c"][1]) == ts(2026, 1, 4)


def _python_lines(path: str, content: bytes, header: bool):
    text = content.decode("utf-8", errors="replace")
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    out = []
    for i, line in enumerate(parts):
        if i < len(parts) - 1 or text.endswith("\n"):
            line = line[:-1] if line.endswith("\r") else line
        if header and i == 0:
            continue
        out.append((path, i + 1, line))
    return out


def test_file_lines_match_python_decoding(spark):
    samples = [
        ("a", b"l1\r\nl2\n\r\nlast"),
        ("b", b""),
        ("c", b"only\r"),
        ("d", b"\xff\xfebad,bytes\r\n\r\n"),
        ("e", b"x\r\r\ny\n"),
    ]
    files = spark.createDataFrame([(p, ts(2026, 1, 1), bytearray(c)) for p, c in samples], FILES)
    for header in (False, True):
        got = sorted(
            (r["_source_file"], r["_row_number"], r["raw_line"])
            for r in ingest.file_lines(files, F.lit(None).cast("timestamp"), header).collect()
        )
        want = sorted(x for p, c in samples for x in _python_lines(p, c, header))
        assert got == want


def test_summary_on_empty_run(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ingest.AUDIT_COLUMNS)).withColumn(
        "file_size_bytes", F.col("file_size_bytes").cast("bigint")
    )
    row = ingest.run_summary(empty).collect()[0]
    assert row["files_processed"] == 0 and row["total_bytes"] == 0 and row["failed_files"] == []


def test_contents_never_cross_a_shuffle(spark, odd, tmp_path, monkeypatch):
    from lakeloom.operators import joins
    from lakeloom.plans.ingest import bronze_file_ingest

    def audit(out):
        return sorted(map(tuple, bronze_file_ingest(spark, odd, out=str(tmp_path / out), fail_on_error=False).collect()), key=str)

    whole = audit("whole")
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 3)  # a manifest far beyond the bound
    assert audit("slices") == whole != []
    files = spark.read.parquet(f"{odd}/landing_files.parquet").select("path", "content")
    paths = files.select("path").where("path like 'source/%'").limit(10).persist()
    joined = joins.join_in_place(files, paths, ["path"], "left_semi")
    assert joined.count() == paths.count() > 3
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
