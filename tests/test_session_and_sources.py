"""Work-root rules, reference-list files and header handling in line numbering."""

from pyspark.sql import functions as F

from lakeloom import session
from lakeloom.sources.files import numbered_lines, read_reference_list


def test_work_root_prefers_explicit_warehouse(spark, tmp_path):
    before = spark.conf.get(session.WAREHOUSE_CONF, None)
    try:
        spark.conf.set(session.WAREHOUSE_CONF, str(tmp_path / "wh"))
        assert session.work_root(spark) == str(tmp_path / "wh")
        a, b = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
        assert a != b and a.startswith(str(tmp_path / "wh") + "/job/run-")
    finally:
        if before is None:
            spark.conf.unset(session.WAREHOUSE_CONF)
        else:
            spark.conf.set(session.WAREHOUSE_CONF, before)


def test_reference_list_file(spark, tmp_path):
    # A small list file made up for the test, with a trailing space kept.
    path = tmp_path / "country.csv"
    path.write_text("C_ID,Country\n1,Norvania\n2,Belland \n-1,Unknown\n")
    rows = [tuple(r) for r in read_reference_list(spark, str(path)).collect()]
    assert rows == [("1", "Norvania"), ("2", "Belland "), ("-1", "Unknown")]


def test_numbered_lines_with_header(spark, tmp_path):
    root = tmp_path / "feed"
    root.mkdir()
    (root / "a.csv").write_bytes(b"header\r\nl2\r\nl3")
    rows = numbered_lines(spark, str(root), F.lit(None).cast("timestamp"), header=True).collect()
    assert sorted((r["_row_number"], r["raw_line"]) for r in rows) == [(2, "l2"), (3, "l3")]
