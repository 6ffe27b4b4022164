"""Round trips through real files: delimited read and write, store listing.

The files are made up for the tests; some rows are deliberately malformed.
"""

import os

import pytest

from lakeloom.operators import legacy
from lakeloom.sources.files import read_delimited, read_store, write_delimited

HEADER = ",".join(legacy.LEGACY_HEADER)
ROWS = [
    "6,45,3,2,6/15/2018,6000001000,6/15/2018,8493,311.01,171.89",
    "6,,3,2,6/15/2018,6000001001,6/15/2018,1,1.50, 0.99 ",
    "é,6,\"3\",2,6/15/2018,6000001002,6/15/2018,5,2.00,1.00",
]


def write_file(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("cp1252"))


def test_delimited_round_trip_is_byte_exact(spark, tmp_path):
    src = str(tmp_path / "in" / "R1.csv")
    write_file(src, [HEADER] + ROWS)
    rows = read_delimited(spark, src, legacy.LEGACY_HEADER)
    got = [tuple(r) for r in rows.collect()]
    assert got[1][1] == "" and got[1][9] == " 0.99 " and got[2][0] == "é" and got[2][2] == '"3"'
    out = str(tmp_path / "out")
    write_delimited(rows.coalesce(1), out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    with open(os.path.join(out, part), "rb") as fh:
        assert fh.read() == open(src, "rb").read()


def test_delimited_read_fails_on_bad_rows(spark, tmp_path):
    src = str(tmp_path / "bad" / "R2.csv")
    write_file(src, [HEADER, ROWS[0], "6,41,3," + "x" * 51 + ",a,b,c,d,e,f"])
    with pytest.raises(Exception):
        read_delimited(spark, src, legacy.LEGACY_HEADER).collect()
    src2 = str(tmp_path / "short" / "R2.csv")
    write_file(src2, [HEADER, "1,2,3"])
    with pytest.raises(Exception):
        read_delimited(spark, src2, legacy.LEGACY_HEADER).collect()


def test_store_listing_is_recursive(spark, tmp_path):
    write_file(str(tmp_path / "store" / "a" / "b" / "f1.csv"), ["x"])
    write_file(str(tmp_path / "store" / "f2.json"), ["{}"])
    got = sorted(r["path"] for r in read_store(spark, str(tmp_path / "store")).collect())
    assert got == ["a/b/f1.csv", "f2.json"]


def test_numbered_lines_across_blocks_match_python(spark, tmp_path):
    from pyspark.sql import functions as F

    from lakeloom.sources.files import numbered_lines

    docs = {
        "a.csv": b"".join(b"line %d,x,y\r\n" % i for i in range(1, 200)),
        "b.csv": b"first\nsecond\r\n\r\nlast",
        "c.csv": b"",
        "d.csv": b"\xff\xfebad\nok\n",
    }
    root = tmp_path / "feed"
    root.mkdir()
    for name, data in docs.items():
        (root / name).write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "16")
    try:
        rows = numbered_lines(spark, str(root), F.lit(None).cast("timestamp")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = sorted((r["_source_file"].rsplit("/", 1)[1], r["_row_number"], r["raw_line"]) for r in rows)
    want = []
    for name, data in docs.items():
        text = data.decode("utf-8", errors="replace")
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        want += [(name, i + 1, p[:-1] if p.endswith("\r") else p) for i, p in enumerate(parts)]
    assert got == sorted(want)
