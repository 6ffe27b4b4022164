"""Dense keys and OLAP invariants."""

from pyspark.sql import functions as F

from lakeloom.operators.identity import dense_keys
from lakeloom.operators.olap import order_members, rollup_members, top_count
from lakeloom.plans import cube


def test_dense_keys_match_a_sorted_listing(spark):
    rows = [(f"id{(i * 7919) % 1000:04d}", i % 13) for i in range(1000)]
    df = spark.createDataFrame(rows, "id string, grp int").repartition(7)
    keyed = dense_keys(df, ["grp", "id"], "k", start=5, partitions=6).collect()
    expected = {r: i + 5 for i, r in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert {(r["id"], r["grp"]): r["k"] for r in keyed} == expected


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("v"))
    a = {r["v"]: r["k"] for r in dense_keys(df.repartition(3), ["v"], "k", partitions=2).collect()}
    b = {r["v"]: r["k"] for r in dense_keys(df.repartition(9), ["v"], "k", partitions=11).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_all_member_equals_sum_and_null_member_is_distinct(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), ("b", 4)], "m string, v int")
    out = rollup_members(df, "m", sums={"s": F.sum("v")}).collect()
    all_row = [r for r in out if r["is_all"]][0]
    members = [r for r in out if not r["is_all"]]
    assert all_row["s"] == sum(r["s"] for r in members) == 12
    assert any(r["m"] is None for r in members) and len(members) == 3


def test_all_member_exists_for_empty_input(spark):
    df = spark.createDataFrame([], "m string, v int")
    out = rollup_members(df, "m", sums={"s": F.sum("v")}, counts={"n": F.count(F.lit(1))}).collect()
    assert [(r["m"], r["is_all"], r["s"], r["n"]) for r in out] == [(None, True, None, 0)]


def test_top_count_and_member_order(spark):
    df = spark.createDataFrame([("x", 5), ("y", 9), ("z", 5), ("w", None)], "name string, s int")
    order = [F.col("s").desc_nulls_last(), F.col("name").asc()]
    top = [r["name"] for r in top_count(df, 2, order).orderBy("rank").collect()]
    assert top == ["y", "x"]
    pos = {r["name"]: r["pos"] for r in order_members(df, order).collect()}
    assert pos == {"y": 1, "x": 2, "z": 3, "w": 4}


def test_cube_all_rows_equal_member_sums(spark, odd):
    rows = cube.sales_cube(spark, odd).collect()
    total = [r for r in rows if r["grouping_id"] == 7][0]
    years = [r for r in rows if r["grouping_id"] == 3]
    assert total["sales_amount"] == sum(r["sales_amount"] for r in years)
    assert total["order_lines"] == sum(r["order_lines"] for r in years)


def test_measure_totals_law(spark, sf0001):
    from lakeloom.sources.tables import read_table

    totals = cube.cube_measure_totals(spark, sf0001).agg(F.sum("sales_amount")).collect()[0][0]
    direct = read_table(spark, sf0001, "internet_sales").agg(F.sum("SalesAmount")).collect()[0][0]
    assert totals == direct
