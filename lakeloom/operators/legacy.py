"""Legacy delimited dataflows: width-checked copies, unions, sorts and typed loads.

A legacy file is code page 1252 text with CRLF line ends: a header line,
then ten comma-separated string fields per line, each at most 50
characters. Quotes mean nothing and empty fields stay empty strings.
File-level checks run on the array of a file's lines with higher-order
functions, so validating a file needs no shuffle; only line-level outputs
explode the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.parse import parse_cents, parse_int, parse_us_date

LEGACY_CHARSET = "windows-1252"
FIELD_WIDTH = 50
FIELD_COUNT = 10
# Header names of a legacy sales file, in file order.
LEGACY_HEADER = [
    "Region", "Country", "Item Type", "Sales Channel", "Order Date",
    "Order ID", "Ship Date", "Units Sold", "Unit Price", "Unit Cost",
]
# Output names of the ten text fields.
TEXT_FIELDS = [
    "region", "country", "item_type", "sales_channel", "order_date",
    "order_id", "ship_date", "units_sold", "unit_price", "unit_cost",
]
# Typed legacy sales table: target column, source header, coercion.
TYPED_MAPPING = [
    ("Region", "Region", "int"),
    ("Country", "Country", "int"),
    ("ItemType", "Item Type", "int"),
    ("SalesChannel", "Sales Channel", "int"),
    ("OrderDate", "Order Date", "date"),
    ("OrderID", "Order ID", "bigint"),
    ("ShipDate", "Ship Date", "date"),
    ("UnitsSold", "Units Sold", "int"),
    ("UnitPrice", "Unit Price", "decimal(10,2)"),
    ("UnitCost", "Unit Cost", "decimal(10,2)"),
]


def enable_legacy_charsets(spark) -> None:
    """Code page 1252 is only available to encode/decode with Java charsets on.

    Undecodable bytes are replaced rather than raised: filters on decoded
    text may be evaluated together with the path filter, so decoding must be
    safe on any file the scan returns.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def file_text(files: DataFrame) -> DataFrame:
    """(path, content, _lines): the file decoded from code page 1252 and split
    at CRLF, the empty rest after a final CRLF dropped (an empty file has no lines)."""
    parts = F.split(F.decode(F.col("content"), LEGACY_CHARSET), "\r\n", -1)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("path", "content", lines.alias("_lines"))


def _data_lines(lines: Column) -> Column:
    return F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))


def line_is_bad(line: Column) -> Column:
    """Other than ten fields, or a field longer than 50 characters."""
    fields = F.split(line, ",", -1)
    return (F.size(fields) != FIELD_COUNT) | F.exists(fields, lambda f: F.length(f) > FIELD_WIDTH)


def file_is_well_formed(lines: Column) -> Column:
    """Every data line (after the header) has ten fields of at most 50 characters."""
    return ~F.exists(_data_lines(lines), line_is_bad)


def line_coerces(line: Column) -> Column:
    """All ten fields coerce strictly to the typed legacy table's types."""
    fields = F.split(line, ",", -1)
    checks = []
    for i, (_, _, kind) in enumerate(TYPED_MAPPING):
        checks.append(_coerce(F.get(fields, i), kind).isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def _coerce(text: Column, kind: str) -> Column:
    if kind == "date":
        return parse_us_date(text)
    if kind.startswith("decimal"):
        return parse_cents(text, kind)
    return parse_int(text, kind)


def copy_output(files: DataFrame) -> DataFrame:
    """(path, status, output_content): the re-encoded copy of each well-formed
    file (header, then every line, CRLF after each), NULL when the copy fails."""
    body = F.concat(F.array_join(F.col("_lines"), "\r\n"), F.lit("\r\n"))
    rebuilt = F.when(F.size("_lines") == 0, F.lit("")).otherwise(body)
    ok = file_is_well_formed(F.col("_lines"))
    return files.select(
        "path",
        F.when(ok, F.lit("copied")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.encode(rebuilt, LEGACY_CHARSET)).otherwise(F.lit(None).cast("binary")).alias("output_content"),
    )


def exploded_lines(files: DataFrame) -> DataFrame:
    """One row per data line: path, line_no (header = 1), raw_line, header fields."""
    out = files.select(
        "path",
        F.split(F.element_at("_lines", 1), ",", -1).alias("_header"),
        F.posexplode("_lines").alias("_pos", "raw_line"),
    )
    return out.where(F.col("_pos") > 0).select(
        "path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "raw_line", "_header"
    )


def text_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ten fields of each line as strings, in header order (plus ``keep``)."""
    parts = F.split(F.col("raw_line"), ",", -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(TEXT_FIELDS)], *(keep or []))


def typed_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines coerced to the typed legacy sales layout (after the columns ``keep``)."""
    parts = F.split(F.col("raw_line"), ",", -1)
    return lines.select(*keep, *[_coerce(F.get(parts, i), kind).alias(target) for i, (target, _, kind) in enumerate(TYPED_MAPPING)])


def error_rows(lines: DataFrame) -> DataFrame:
    """Error side output: column-count errors, else the first over-wide field."""
    fields = F.split(F.col("raw_line"), ",", -1)
    wide = F.array_position(F.transform(fields, lambda f: F.length(f) > FIELD_WIDTH), F.lit(True))
    code = F.when(F.size(fields) != FIELD_COUNT, F.lit("column_count")).when(wide > 0, F.lit("truncation"))
    column = F.when(F.size(fields) != FIELD_COUNT, F.lit(None).cast("string")).when(
        wide > 0, F.get(F.col("_header"), (wide - 1).cast("int"))
    )
    return lines.select("path", "line_no", "raw_line", code.alias("error_code"), column.alias("error_column")).where(
        F.col("error_code").isNotNull()
    )


def map_columns(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Rename and convert columns: (target, source, type) per column. Typed columns are cast; text is coerced
    strictly, and a value that does not fit stops the job with its column and text. NULL stays NULL."""
    kinds = dict(df.dtypes)

    def convert(target: str, source: str, kind: str) -> Column:
        value = F.col(f"`{source}`")
        if kinds[source] != "string":
            return value.cast(kind).alias(target)
        fitting = _coerce(value, kind)
        error = F.raise_error(F.concat(F.lit(f"{source} does not fit {target} ({kind}): "), value))
        return F.when(value.isNotNull() & fitting.isNull(), error.cast(kind)).otherwise(fitting).alias(target)

    return df.select(*[convert(*entry) for entry in mapping])
