"""Jobs without reference SQL, checked against plain-Python versions over
the stored tables."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import legacy, sales
from lakeloom.sources.tables import read_table

INT_RE = re.compile(r"^[+-]?[0-9]+$")
CENTS_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$")
US_DATE_RE = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def py_int(text, bits=32):
    if not INT_RE.match(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_cents(text):
    if not CENTS_RE.match(text):
        return None
    v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("100000000") else None


def py_us_date(text):
    if not US_DATE_RE.match(text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return date(y, m, d)
    except ValueError:
        return None


def legacy_files(spark, base):
    rows = read_table(spark, base, "landing_files").where(F.col("path").startswith("legacy/")).collect()
    out = {}
    for r in rows:
        lines = bytes(r["content"]).decode("cp1252", errors="replace").split("\r\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        out[r["path"]] = lines
    return out


def test_legacy_union_load_matches_python(spark, sf001, tmp_path):
    want = []
    for path, lines in legacy_files(spark, sf001).items():
        rows, ok = [], True
        for line in lines[1:]:
            f = line.split(",")
            if len(f) != 10 or any(len(x) > 50 for x in f):
                ok = False
                break
            typed = (py_int(f[0]), py_int(f[1]), py_int(f[2]), py_int(f[3]), py_us_date(f[4]), py_int(f[5], 64),
                     py_us_date(f[6]), py_int(f[7]), py_cents(f[8]), py_cents(f[9]))
            if any(v is None for v in typed):
                ok = False
                break
            rows.append(typed)
        if ok:
            want += rows
    got = [tuple(r) for r in legacy.legacy_union_load(spark, sf001, out=str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_legacy_star_load_dimensions_match_python(spark, odd, tmp_path):
    lines = read_table(spark, odd, "list_lines").collect()
    per_file = {}
    for r in lines:
        if r["line_no"] > 1 and r["list_file"] in legacy.STAR_TABLES:
            ident, _, name = r["line"].partition(",")
            per_file.setdefault(r["list_file"], []).append((ident, name if "," in r["line"] else None))
    want = []
    for f, rows in per_file.items():
        ids = [py_int(i) for i, _ in rows]
        if all(i is not None for i in ids):
            want += [(legacy.STAR_TABLES[f], i, n) for i, (_, n) in zip(ids, rows)]
    got = [tuple(r) for r in legacy.legacy_star_load(spark, odd, out=str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_mixed_union_stacks_three_inputs(spark, sf001, tmp_path):
    union = legacy.legacy_mixed_union(spark, sf001).persist()
    rows = {name: union.where(F.col("input") == name).drop("input") for name in ("R1.csv", "R2.csv", "sales_data")}
    stored = read_table(spark, sf001, "sales_data").select(*rows["sales_data"].columns)
    assert rows["sales_data"].exceptAll(stored).isEmpty() and rows["sales_data"].count() == stored.count()
    typed = legacy.legacy_union_load(spark, sf001, out=str(tmp_path))
    exports = rows["R1.csv"].unionByName(rows["R2.csv"])
    assert 0 < exports.count() <= typed.count() and exports.exceptAll(typed).isEmpty()


def test_a_value_that_does_not_fit_stops_the_union(spark):
    good, bad = (spark.createDataFrame([(v, 1)], "n string, m int") for v in ("7", "7.5"))
    mapping = [("N", "n", "int"), ("M", "m", "bigint")]
    assert [tuple(r) for r in legacy.union_mapped({"a": (good, mapping)}).collect()] == [(7, 1, "a")]
    with pytest.raises(Exception, match=r"n does not fit N \(int\): 7\.5"):
        legacy.union_mapped({"a": (good, mapping), "b": (bad, mapping)}).collect()


def test_a_day_run_twice_in_one_place_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    from lakeloom.plans import daily

    # Rows that would fail the gate are left out, so that the day is published.
    clean = sales.silver(spark, sf0001).where("unit_price >= 0 and unit_cost >= 0 and units_sold <= 10000 and ship_date >= order_date")
    ids = clean.select("order_id").persist()
    monkeypatch.setattr(sales, "silver_from_classified", lambda rows, at, build=sales.silver_from_classified: build(rows, at).join(ids, "order_id", "left_semi"))
    home, seen = sales.warehouse(spark, str(tmp_path), "x"), []
    for _ in range(2):
        log = {r["task_id"]: r["status"] for r in daily.daily_batch_run(spark, sf0001, out=home.root).collect()}
        assert log == dict.fromkeys(daily.TASKS, "success")
        tables = [home.read(name) for name in (daily.BRONZE, sales.SILVER, sales.REJECTIONS, sales.FACT)]
        seen.append([sorted(map(str, table.drop("_loaded_at", "rejected_at").collect())) for table in tables])
    assert seen[0] == seen[1] and all(seen[0])
