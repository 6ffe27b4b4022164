"""Legacy delimited dataflows on hand-written files.

The file contents are made up for the tests; some are deliberately
over-wide, short or unparseable.
"""

from pyspark.sql import functions as F

from lakeloom.operators import legacy
from lakeloom.operators.identity import dense_keys
from tests.helpers import ts

FILES = "path string, modification_time timestamp, content binary"
HEADER = ",".join(legacy.LEGACY_HEADER)


def files(spark, docs: dict[str, str]):
    legacy.enable_legacy_charsets(spark)
    rows = [(p, ts(2026, 1, 1), bytearray(t.encode("cp1252"))) for p, t in docs.items()]
    return legacy.file_text(spark.createDataFrame(rows, FILES))


GOOD = HEADER + "\r\n" + "6,45,3,2,6/15/2018,6000001000,6/15/2018,8493,311.01,171.89\r\n" + "6,6,3,2,6/15/2018,6000001001,6/15/2018,1,1.5,0.99\r\n"
WIDE = HEADER + "\r\n" + "6,41,3,2,6/15/2018,1," + "x" * 51 + ",1,1.00,1.00\r\n"
SHORT = HEADER + "\r\n" + "6,41,3\r\n"
ACCENT = HEADER + "\r\n" + "6,68,3,2,6/15/2018,6000001002,6/15/2018,5,2.00,1.00\r\n"
BADNUM = HEADER + "\r\n" + "6,41,3,2,2/30/2018,1,6/15/2018,1,1.00,1.00\r\n"


def test_copy_is_byte_identical_for_good_files(spark):
    docs = {"legacy/a/R1.csv": GOOD, "legacy/b/R2.csv": WIDE, "legacy/c/R1.csv": HEADER + "\r\n" + "é,1,2,3,4,5,6,7,8,9\r\n"}
    out = {r["path"]: r for r in legacy.copy_output(files(spark, docs)).collect()}
    assert out["legacy/a/R1.csv"]["status"] == "copied"
    assert bytes(out["legacy/a/R1.csv"]["output_content"]) == GOOD.encode("cp1252")
    assert bytes(out["legacy/c/R1.csv"]["output_content"]) == docs["legacy/c/R1.csv"].encode("cp1252")
    assert out["legacy/b/R2.csv"]["status"] == "failed" and out["legacy/b/R2.csv"]["output_content"] is None


def test_error_rows(spark):
    docs = {"legacy/b/R2.csv": WIDE, "legacy/s/R1.csv": SHORT, "legacy/a/R1.csv": GOOD}
    got = sorted(tuple(r) for r in legacy.error_rows(legacy.exploded_lines(files(spark, docs))).select(
        "path", "line_no", "error_code", "error_column").collect())
    assert got == [("legacy/b/R2.csv", 2, "truncation", "Ship Date"), ("legacy/s/R1.csv", 2, "column_count", None)]


def test_text_sort_order(spark):
    docs = {"legacy/a/R1.csv": GOOD, "legacy/d/R2.csv": ACCENT}
    rows = legacy.text_fields(legacy.exploded_lines(files(spark, docs)))
    ranked = dense_keys(rows, legacy.TEXT_FIELDS, "pos").orderBy("pos").select("country").collect()
    assert [r[0] for r in ranked] == ["45", "6", "68"]


def test_strict_coercion_fails_whole_file(spark):
    f = files(spark, {"legacy/a/R1.csv": GOOD, "legacy/e/R1.csv": BADNUM})
    ok = f.select("path", F.forall(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))), legacy.line_coerces).alias("ok"))
    got = {r["path"]: r["ok"] for r in ok.collect()}
    assert got == {"legacy/a/R1.csv": True, "legacy/e/R1.csv": False}
    typed = legacy.typed_rows(legacy.exploded_lines(f.where(F.col("path") == "legacy/a/R1.csv"))).collect()
    assert typed[1]["UnitPrice"] is not None and str(typed[1]["UnitPrice"]) == "1.50"


def test_union_sort_positions_follow_text_order(spark, sf001, tmp_path):
    from lakeloom.plans.legacy import legacy_union_sort

    rows = legacy_union_sort(spark, sf001, out=str(tmp_path)).collect()
    ordered = [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["pos"])]
    assert [r["pos"] for r in sorted(rows, key=lambda r: r["pos"])] == list(range(1, len(rows) + 1))
    assert ordered == sorted(ordered, key=lambda t: tuple(x.encode("utf-8") for x in t))


def test_files_loaded_in_turn_add_up(spark, tmp_path):
    from lakeloom.plans.legacy import legacy_union_load

    docs = {"legacy/a/R1.csv": GOOD, "legacy/b/R2.csv": ACCENT, "legacy/b/R3.csv": BADNUM}
    rows = [(p, ts(2026, 1, 1), bytearray(t.encode("cp1252"))) for p, t in docs.items()]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/landing_files.parquet")
    prefixes = ["legacy/a/", "legacy/b/", "legacy/a/", "legacy/"]
    assert [legacy_union_load(spark, str(tmp_path), prefix, f"{tmp_path}/out").count() for prefix in prefixes] == [2, 3, 3, 3]
    assert {r["path"] for r in spark.read.parquet(f"{tmp_path}/out/legacy_load_failures").collect()} == {"legacy/b/R3.csv"}
