"""The quality gate: a failing check publishes nothing; clean input publishes."""

import os

from lakeloom.plans import sales
from lakeloom.plans.checks import gated_gold_publish
from tests.helpers import bronze, feed_line, list_lines, ts


def test_failing_checks_publish_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "gate")
    rows = gated_gold_publish(spark, odd, out=out).collect()
    assert any(not r["passed"] for r in rows) and not any(r["published"] for r in rows)
    assert sales.warehouse(spark, out, "x").read(sales.FACT) is None
    assert os.path.exists(os.path.join(out, "gate_results"))


def test_clean_input_publishes(spark, tmp_path):
    base = str(tmp_path / "tables")
    # Clean feed lines and reference lists made up for this test.
    lines = [
        ("f.csv", ts(2025, 1, 6), 1, feed_line(order_id="1")),
        ("f.csv", ts(2025, 1, 6), 2, feed_line(order_id="2", units="3", price="1.10", cost="0.50")),
    ]
    bronze(spark, lines).write.parquet(os.path.join(base, "feed_lines.parquet"))
    lists = {
        "country.csv": ["C_ID,Country", "1,Norvania", "-1,Unknown"],
        "product.csv": ["I_ID,I_Type", "1,Desk Lamps", "-1,Unknown"],
        "region.csv": ["R_ID,Region", "1,North", "-1,Unknown"],
        "channel.csv": ["S_ID,S_Channel", "1,Online", "-1,Unknown"],
        "branch.csv": ["B_ID,B_Name", "1,Riverside", "-1,Unknown"],
        "category.csv": ["C_ID,C_Name", "1,Home", "-1,Unknown"],
    }
    list_lines(spark, lists).write.parquet(os.path.join(base, "list_lines.parquet"))
    out = str(tmp_path / "gate")
    rows = gated_gold_publish(spark, base, out=out).collect()
    assert all(r["passed"] and r["published"] for r in rows) and len(rows) == 7
    assert sales.warehouse(spark, out, "x").read(sales.FACT).count() == 2
