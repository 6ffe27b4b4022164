"""What an incremental load writes and reads besides the published tables."""

from pyspark.sql import DataFrame

from lakeloom.operators.dedup import latest_per_key
from lakeloom.sources import published


def test_latest_rows_carry_each_column_once(spark):
    rows = spark.createDataFrame([("k", 1, "x"), ("k", 2, "y"), ("j", 1, None)], "k string, n int, v string")
    latest = latest_per_key(rows, ["k"], ["n"])
    assert sorted(map(tuple, latest.collect())) == [("j", 1, None), ("k", 2, "y")]
    assert "max_by" not in latest._jdf.queryExecution().toString()
