"""Quality checks on small rows made up for the tests, including NULLs."""


from lakeloom.operators import quality
from tests.helpers import list_lines


def test_accepted_values_are_exact_and_null_passes(spark):
    df = spark.createDataFrame([("success",), ("FAIL",), (None,), ("failed ",), ("FAIL",)], "status string")
    got = sorted(tuple(r) for r in quality.accepted_value_violations(df, "t", "status", ["success", "failed"]).collect())
    assert got == [("t", "status", "FAIL", 2), ("t", "status", "failed ", 1)]


def test_dimension_problems(spark):
    df = spark.createDataFrame(
        [(None, "a"), (None, "b"), ("1", "x"), ("1", "x"), ("2", "y"), ("2", "z"), ("3", None), ("3", "w")],
        "k string, a string",
    )
    got = {r["problem"]: r["count"] for r in quality.dimension_problems(df, "d", "k", "a").collect()}
    assert got == {"null_key": 2, "duplicate_key": 3, "conflicting_attribute": 1}


def test_row_rules_first_broken_and_null_passes(spark):
    df = spark.createDataFrame(
        [("a", 0, -1.0, -1.0), ("b", None, -1.0, 1.0), ("c", 5, None, -2.0), ("d", None, None, None)],
        "order_id string, units_sold int, unit_price double, unit_cost double",
    )
    got = {r["order_id"]: r["rule"] for r in quality.predicate_violations(df, quality.silver_row_rules(), ["order_id"]).collect()}
    assert got == {"a": "units_sold > 0", "b": "unit_price >= 0", "c": "unit_cost >= 0"}


def test_range_check_is_inclusive_and_null_passes(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 10000), ("d", 10001), ("e", None)], "order_id string, units_sold int")
    got = sorted(r["order_id"] for r in quality.out_of_range(df, "units_sold", 1, 10000, ["order_id"]).collect())
    assert got == ["a", "d"]


def test_reference_list_audit_messages(spark):
    lines = list_lines(
        spark,
        {
            "branch.csv": ["B_ID,B_Name", "1,Riverside", "-1,Unknown"],
            "category.csv": ["c_id,c_name", "1,Home", "-1,Unknown"],
            "channel.csv": ["S_ID,S_Channel"],
            "region.csv": ["R_ID,Region", "1,North"],
        },
    )
    headers = {"branch.csv": "B_ID,B_Name", "category.csv": "C_ID,C_Name", "channel.csv": "S_ID,S_Channel", "region.csv": "R_ID,Region"}
    got = {r["list_file"]: (r["ok"], r["member_rows"], r["message"]) for r in quality.reference_list_audit(lines, headers).collect()}
    assert got == {
        "branch.csv": (True, 1, "OK - 1 data rows + 1 Unknown sentinel row"),
        "category.csv": (False, 1, "Headers mismatch"),
        "channel.csv": (False, 0, "File is empty"),
        "region.csv": (False, 1, "Missing Unknown sentinel row"),
    }


def test_lookup_misses_on_empty_fact(spark):
    schema = ", ".join(f"{k} string" for _, k in quality.FACT_KEY_COLUMNS)
    rows = quality.lookup_misses(spark.createDataFrame([], schema)).collect()
    assert len(rows) == 6 and all(r["misses"] == 0 and r["fact_rows"] == 0 and r["miss_rate"] is None for r in rows)


def test_schema_differences(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert quality.schema_differences(df.schema, [("a", "string", True), ("b", "int", False)]) == []
    diffs = quality.schema_differences(df.schema, [("a", "string", True), ("b", "bigint", False), ("c", "date", False)])
    assert "missing column c" in diffs and "column b is int, expected bigint" in diffs


def test_orphans_count_distinct_keys(spark):
    fact = spark.createDataFrame(
        [("k1", "-1", "x", "x", "x", "x"), ("zz", "-1", "x", "x", "x", "x"), ("zz", "-1", "x", "x", "x", "x")],
        ", ".join(f"{k} string" for _, k in quality.FACT_KEY_COLUMNS),
    )
    members = spark.createDataFrame(
        [(d, "k1" if d == "country" else "x") for d, _ in quality.FACT_KEY_COLUMNS], "dimension string, member_key string"
    )
    got = [tuple(r) for r in quality.orphan_keys(fact, members).collect()]
    assert got == [("country", "zz", 2)]
