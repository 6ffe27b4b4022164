"""One day of the sales pipeline as an ordered sequence of Spark jobs.

Order: land new files; turn landed feed files into bronze lines; read the
mark; build silver and its rejection log; test silver; build gold behind the
quality gate; publish them together with the new mark; record row
counts. Every step appends one row to the run's task log; after a failed
step the remaining steps are marked ``upstream_failed``. The Spark driver
only sequences jobs and keeps a handful of counts.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import cleanse, dimensions, fact, incremental, ingest
from lakeloom.plans import sales
from lakeloom.plans.checks import gate_checks
from lakeloom.plans.ingest import land_files
from lakeloom.operators.quality import orphan_keys
from lakeloom.sources.tables import INGEST_LOG, LANDING_FILES, WATERMARKS, append_run, read_table

LOGICAL_TS = datetime(2026, 3, 15, tzinfo=timezone.utc)
RUN_TS = datetime(2026, 3, 15, 2, 0, tzinfo=timezone.utc)
#: Lines of the files that daily runs have landed, beside the feed's older bronze lines.
BRONZE = "bronze_lines"
TASKS = [
    "bronze_ingest",
    "read_watermark",
    "silver_build",
    "silver_tests",
    "gold_build",
    "gold_tests",
    "advance_watermark",
    "collect_metrics",
]
TASK_LOG_SCHEMA = (
    "run_id string, dag_run_id string, task_id string, status string, started_at timestamp, "
    "finished_at timestamp, error_message string, records_processed bigint"
)


def daily_batch_run(
    spark: SparkSession,
    base: str,
    logical_ts: datetime = LOGICAL_TS,
    run_ts: datetime = RUN_TS,
    source: str = "sales_feed",
    out: str | None = None,
) -> DataFrame:
    """Run the day and return its task log.

    The first run below ``out`` builds silver in full; a later one loads it
    incrementally: orders dated after the published mark replace same-key rows. Silver, the rejection log, gold and the
    mark are published together once all checks pass. Running a day again adds no line twice.
    """
    home = sales.warehouse(spark, out, "daily_batch_run")
    out, before = home.root, home.current()
    dag_run_id = f"scheduled__{logical_ts.isoformat()}__{source}"
    log: list[tuple] = []
    state: dict = {}

    def step(task: str, body) -> bool:
        start = datetime.now(timezone.utc)
        t0 = time.perf_counter()
        try:
            records = body()
            status, error = "success", None
        except Exception as exc:  # the log records the failure; later steps are skipped
            records, status, error = None, "failed", f"{type(exc).__name__}: {exc}"
        finished = datetime.fromtimestamp(start.timestamp() + (time.perf_counter() - t0), timezone.utc)
        log.append((str(uuid.uuid4()), dag_run_id, task, status, start, finished, error, records))
        return status == "success"

    def bronze_ingest():
        files = ingest.modified_since(read_table(spark, base, LANDING_FILES), logical_ts)
        audit = land_files(spark, files, read_table(spark, base, INGEST_LOG), run_ts, out, fail_on_error=True)
        return audit.count()

    def read_watermark():
        stored = incremental.mark_value(read_table(spark, base, WATERMARKS), source)
        state["mark"] = before.marks.get(source, stored)
        return None

    def silver_build():
        landed = spark.read.schema(ingest.LANDED_SCHEMA).parquet(f"{out}/bronze_files").where(
            (F.col("landing_date") == F.lit(run_ts.astimezone(timezone.utc).date()))
            & (F.col("landed_at") == F.lit(run_ts).cast("timestamp"))
        )
        records = landed.select(F.col("source_path").alias("path"), "content").where(ingest.is_feed_file(F.col("path")))
        loaded = home.read(BRONZE, before)
        if loaded is not None:
            at_this_run = loaded.where(F.col("_ingested_at") == F.lit(run_ts).cast("timestamp"))
            records = records.join(at_this_run.select(F.col("_source_file").alias("path")).distinct(), "path", "left_anti")
        added = home.stage(BRONZE, ingest.file_lines(records, F.lit(run_ts).cast("timestamp")))
        lines = sales.bronze(spark, base).unionByName(added.rows)
        classified = cleanse.classify(lines if loaded is None else lines.unionByName(loaded))
        rebuilt = sales.silver_from_classified(classified, run_ts)
        target = home.read(sales.SILVER, before)
        if target is not None:
            batch = incremental.above_mark(rebuilt, "order_date", state["mark"])
            incremental.guard_schema(target, batch)
            rebuilt = incremental.upsert(target, batch, ["order_id"])
        state["silver"] = home.stage(sales.SILVER, rebuilt)
        state["bronze"] = added
        state["rejections"] = home.stage(sales.REJECTIONS, cleanse.rejected_rows(classified, run_ts))
        return state["silver"].rows.count()

    def silver_and_gold_tests():
        silver, members = state["silver"].rows, sales.members(spark, base)
        state["gold"] = home.stage(sales.FACT, fact.build_fact(silver, dimensions.name_lookup(members)))
        results = gate_checks(silver, members, state["gold"].rows).withColumn("checked_at", F.lit(run_ts).cast("timestamp"))
        state["failures"] = append_run(results, f"{out}/gate_results").where(F.col("failures") > 0).count()
        return state["failures"]

    def gold_build():
        if state["failures"]:
            raise RuntimeError(f"{state['failures']} quality checks failed; published tables left unchanged")
        state["dimensions"] = sales.stage_dimensions(home, sales.members(spark, base))
        return state["gold"].rows.count()

    def gold_tests():
        return orphan_keys(state["gold"].rows, sales.members(spark, base)).count()

    def advance_watermark():
        batch = incremental.above_mark(state["silver"].rows, "order_date", state["mark"])
        advanced = incremental.advance_mark(batch, "order_date", source, state["mark"], run_ts).first()
        tables = [state["silver"], state["rejections"], state["gold"], *state["dimensions"]]
        mark = advanced["new_watermark"].astimezone(timezone.utc)
        home.commit(run_ts, tables, [state["bronze"]], {source: mark})
        return advanced["batch_rows"]

    def collect_metrics():
        counts = [(layer, name, home.read(name)) for layer, name in (("silver", sales.SILVER), ("silver", sales.REJECTIONS), ("gold", sales.FACT))]
        snap = None
        for layer, table, df in counts:
            one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(run_ts).cast("timestamp").alias("snapshot_at"), F.lit(layer).alias("layer"),
                F.lit(table).alias("table_name"), "row_count",
            )
            snap = one if snap is None else snap.unionByName(one)
        snap.write.mode("append").parquet(f"{out}/row_counts")
        return len(counts)

    bodies = {
        "bronze_ingest": bronze_ingest,
        "read_watermark": read_watermark,
        "silver_build": silver_build,
        "silver_tests": silver_and_gold_tests,
        "gold_build": gold_build,
        "gold_tests": gold_tests,
        "advance_watermark": advance_watermark,
        "collect_metrics": collect_metrics,
    }
    failed = False
    for task in TASKS:
        if failed:
            log.append((str(uuid.uuid4()), dag_run_id, task, "upstream_failed", None, None, None, None))
            continue
        failed = not step(task, bodies[task])
    return append_run(spark.createDataFrame(log, TASK_LOG_SCHEMA), f"{out}/task_runs")
