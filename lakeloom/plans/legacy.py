"""Legacy package dataflows over the legacy files in the source store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import session
from lakeloom.functions.keys import UNKNOWN_KEY
from lakeloom.functions.text import split_first_comma
from lakeloom.operators import fact, legacy
from lakeloom.operators.identity import dense_keys
from lakeloom.operators.joins import broadcast_if_bounded
from lakeloom.plans import sales
from lakeloom.sources.raw_files import write_named_files
from lakeloom.sources.tables import LANDING_FILES, LIST_LINES, SALES_DATA, append_run, read_table


def _legacy_files(spark: SparkSession, base: str, prefix: str = "legacy/") -> DataFrame:
    legacy.enable_legacy_charsets(spark)
    files = read_table(spark, base, LANDING_FILES).where(F.col("path").startswith(prefix))
    return legacy.file_text(files)


def legacy_csv_copy(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Width-checked copy of each legacy file; well-formed files are written byte for byte,
    under their own path below the folder ``legacy_copies``, in place of any earlier copy."""
    out = out or session.new_run_dir(spark, "legacy_csv_copy")
    copies = legacy.copy_output(_legacy_files(spark, base))
    written = copies.where(F.col("status") == "copied").select("path", F.col("output_content").alias("content"))
    write_named_files(written, f"{out}/legacy_copies")
    return copies


def _good_lines(spark: SparkSession, base: str) -> DataFrame:
    files = _legacy_files(spark, base)
    return legacy.exploded_lines(files.where(legacy.file_is_well_formed(F.col("_lines"))))


def legacy_union_sort(
    spark: SparkSession, base: str, drop_duplicates: bool = False, out: str | None = None
) -> DataFrame:
    """Data lines of all well-formed legacy files sorted on all ten fields as
    text; duplicates are kept unless ``drop_duplicates``.

    The sorted rows are written as delimited text with a header: a
    range-partitioned, globally ordered set of part files.
    """
    out = out or session.new_run_dir(spark, "legacy_union_sort")
    rows = legacy.text_fields(_good_lines(spark, base), keep=["path", "line_no"])
    if drop_duplicates:
        rows = rows.dropDuplicates(legacy.TEXT_FIELDS)
    # Rows equal in all ten fields are interchangeable; the file position only
    # spreads a large group of copies over several range partitions.
    ranked = dense_keys(rows, [*legacy.TEXT_FIELDS, "path", "line_no"], "pos", start=1)
    ranked.orderBy("pos").select(*legacy.TEXT_FIELDS).write.mode("overwrite").options(
        header=True, lineSep="\r\n", quote="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{out}/merged_sorted")
    return ranked.select("pos", *legacy.TEXT_FIELDS)


def _typed_load(files: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(typed rows of files that load, per-file load status)."""
    ok = legacy.file_is_well_formed(F.col("_lines")) & F.forall(
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))), legacy.line_coerces
    )
    flagged = files.withColumn("_loads", ok)
    status = flagged.select("path", F.when(F.col("_loads"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"))
    rows = legacy.typed_rows(legacy.exploded_lines(flagged.where("_loads")), keep)
    return rows, status


LEGACY_SALES = "legacy_sales"
LEGACY_FILES = "legacy_files_loaded"


def legacy_union_load(spark: SparkSession, base: str, prefix: str = "legacy/", out: str | None = None) -> DataFrame:
    """Append the legacy files below ``prefix`` to the typed legacy sales table, and return the table.

    A file with any line that fails to coerce adds no rows and is reported in ``legacy_load_failures``. Files
    loaded before are skipped, so loading again adds nothing.
    """
    home = sales.warehouse(spark, out, "legacy_union_load")
    files, loaded = _legacy_files(spark, base, prefix), home.read(LEGACY_FILES)
    if loaded is not None:
        files = files.join(broadcast_if_bounded(loaded), "path", "left_anti")
    rows, status = _typed_load(files)
    append_run(status.where(F.col("status") == "failed"), f"{home.root}/legacy_load_failures")
    done = status.where(F.col("status") == "loaded").select("path")
    home.commit(sales.RUN_TS, deltas=[home.stage(LEGACY_SALES, rows), home.stage(LEGACY_FILES, done)])
    return home.read(LEGACY_SALES)


def legacy_error_rows(spark: SparkSession, base: str) -> DataFrame:
    """Error side output of the legacy lines: raw line, error code, offending column."""
    return legacy.error_rows(legacy.exploded_lines(_legacy_files(spark, base)))


# Published name of each reference list in the star bulk load.
STAR_TABLES = {
    "branch.csv": "branch",
    "category.csv": "category",
    "channel.csv": "channel",
    "country.csv": "country",
    "product.csv": "product",
    "region.csv": "region",
}


def legacy_star_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bulk-load the legacy fact rows and six typed dimension tables, no joins."""
    from lakeloom.functions.parse import parse_int

    out = out or session.new_run_dir(spark, "legacy_star_load")
    rows, _ = _typed_load(_legacy_files(spark, base))
    rows.write.mode("overwrite").parquet(f"{out}/fact_legacy_sales")
    names = F.create_map(*[x for k, v in STAR_TABLES.items() for x in (F.lit(k), F.lit(v))])
    ident, name = split_first_comma(F.col("line"))
    lines = read_table(spark, base, LIST_LINES).where(F.col("line_no") > 1).select(
        names[F.col("list_file")].alias("table_name"), parse_int(ident).alias("id"), ident.alias("_id_text"), name.alias("name")
    ).where(F.col("table_name").isNotNull())
    failed = lines.where(F.col("id").isNull()).select("table_name").distinct()
    # At most one row per reference list file.
    loaded = lines.join(broadcast_if_bounded(failed), "table_name", "left_anti").select("table_name", "id", "name")
    for table in STAR_TABLES.values():
        loaded.where(F.col("table_name") == table).select("id", "name").write.mode("overwrite").parquet(f"{out}/dim_{table}")
    return spark.read.parquet(*[f"{out}/dim_{t}" for t in STAR_TABLES.values()]).limit(0).unionByName(
        loaded, allowMissingColumns=True
    ).select("table_name", "id", "name")


def union_mapped(inputs: dict[str, tuple[DataFrame, list[tuple[str, str, str]]]]) -> DataFrame:
    """Stack inputs of different layouts: each is (rows, column map of target, source and type).

    Text is coerced strictly: a value that does not fit its target fails the job. The column
    ``input`` tells the rows apart.
    """
    mapped = [legacy.map_columns(rows, mapping).withColumn("input", F.lit(name)) for name, (rows, mapping) in inputs.items()]
    return reduce(DataFrame.unionByName, mapped)


def legacy_mixed_union(spark: SparkSession, base: str, file_names: tuple[str, ...] = ("R1.csv", "R2.csv")) -> DataFrame:
    """Union the legacy exports of the given names and the legacy database's sales table.

    The exports are text under their header's names, the table is typed and has names of its own; each
    is brought into the typed legacy layout by its column map. Files that fail to load are left out.
    """
    files = _legacy_files(spark, base)
    loads = _typed_load(files)[1].where("status = 'loaded'").select("path")
    parts = F.split(F.col("raw_line"), ",", -1)
    as_text = legacy.exploded_lines(files.join(loads, "path", "left_semi")).select(
        "path", *[F.get(parts, i).alias(h) for i, h in enumerate(legacy.LEGACY_HEADER)]
    )
    exports = {name: (as_text.where(F.col("path").endswith(f"/{name}")), legacy.TYPED_MAPPING) for name in file_names}
    by_own_name = [(target, target, kind) for target, _, kind in legacy.TYPED_MAPPING]
    return union_mapped({**exports, SALES_DATA: (read_table(spark, base, SALES_DATA), by_own_name)})


# Legacy id column of each dimension; legacy files hold no branch or category.
LEGACY_IDS = {"country": "Country", "region": "Region", "product": "ItemType", "channel": "SalesChannel"}


def legacy_history_migration(
    spark: SparkSession, base: str, run_ts: datetime = sales.RUN_TS, out: str | None = None
) -> DataFrame:
    """The sales fact with the legacy orders beside the daily ones.

    A legacy order takes its latest copy (by file time, path and line) with units
    above zero, and resolves its numeric ids through the reference lists, Unknown on
    a miss. Daily orders win over legacy ones of the same id. Files that fail to load
    are listed in ``legacy_load_failures``; the fact is published only if every key
    exists in its dimension.
    """
    home = sales.warehouse(spark, out, "legacy_history_migration")
    rows, status = _typed_load(_legacy_files(spark, base), ("path", "line_no"))
    append_run(status.where(F.col("status") == "failed"), f"{home.root}/legacy_load_failures")
    times = read_table(spark, base, LANDING_FILES).select("path", "modification_time")
    columns = [name for name, _, _ in legacy.TYPED_MAPPING if name != "OrderID"]
    orders = (
        rows.where("UnitsSold > 0")
        .join(times, "path")
        .groupBy("OrderID")
        .agg(F.max_by(F.struct(*columns), F.struct("modification_time", "path", "line_no")).alias("last"))
        .select(F.col("OrderID").cast("string").alias("order_id"), "last.*")
    )
    members = sales.members(spark, base)
    for dimension, column in LEGACY_IDS.items():
        ids = members.where(F.col("dimension") == dimension).groupBy(F.col("member_id").alias(f"_{dimension}")).agg(
            F.min("member_key").alias(f"{dimension}_key")
        )
        orders = orders.join(broadcast_if_bounded(ids), F.col(column).cast("string") == F.col(f"_{dimension}"), "left")
    unknown = F.lit(UNKNOWN_KEY)
    history = orders.select(
        "order_id",
        F.col("OrderDate").alias("order_date"),
        F.col("ShipDate").alias("ship_date"),
        *[F.coalesce(f"{dimension}_key", unknown).alias(f"{dimension}_key") for dimension in LEGACY_IDS],
        unknown.alias("branch_key"),
        unknown.alias("category_key"),
        F.col("UnitsSold").alias("units_sold"),
        F.col("UnitPrice").alias("unit_price"),
        F.col("UnitCost").alias("unit_cost"),
        fact.derived_amount("UnitsSold", "UnitPrice").alias("total_revenue"),
        fact.derived_amount("UnitsSold", "UnitCost").alias("total_cost"),
        F.lit(run_ts).cast("timestamp").alias("_loaded_at"),
        F.lit("legacy").alias("origin"),
    )
    daily = append_run(sales.gold_fact(spark, base, run_ts).withColumn("origin", F.lit("daily")), f"{home.root}/_staging/daily")
    merged = daily.unionByName(history.join(daily, "order_id", "left_anti"))
    home.commit(run_ts, [sales.stage_fact(home, merged, members)])
    return home.read(sales.FACT).select(*fact.FACT_COLUMNS, "origin")
