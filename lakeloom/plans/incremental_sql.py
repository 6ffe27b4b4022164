"""Reference SQL (DuckDB dialect) stating what the incremental jobs return."""

from lakeloom.plans.sales_sql import SILVER_CTES, silver_ctes

EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
SALES_FEED_MARK = f"coalesce((SELECT watermark_ts FROM watermarks WHERE source_name = 'sales_feed'), {EPOCH})"

SOURCE_MARKS = f"""
SELECT s.source_name, coalesce(w.watermark_ts, {EPOCH}) AS watermark_ts, w.source_name IS NULL AS is_default
FROM (VALUES ('sales_feed'), ('legacy_sales'), ('returns_feed'), ('stream_feed')) s(source_name)
LEFT JOIN watermarks w ON w.source_name = s.source_name
"""

MARKS_AFTER_SET = """
SELECT source_name, watermark_ts, updated_at FROM watermarks WHERE source_name NOT IN ('sales_feed', 'stream_feed')
UNION ALL SELECT 'sales_feed', TIMESTAMPTZ '2025-12-01 00:00:00+00', TIMESTAMPTZ '2026-03-15 02:00:00+00'
UNION ALL SELECT 'stream_feed', TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-03-15 02:00:00+00'
"""

MARKS_AFTER_INIT = f"""
SELECT source_name, watermark_ts, updated_at FROM watermarks
UNION ALL
SELECT s, {EPOCH}, TIMESTAMPTZ '2026-03-15 02:00:00+00'
FROM (VALUES ('sales_feed'), ('stream_feed'), ('legacy_sales')) v(s) WHERE s NOT IN (SELECT source_name FROM watermarks)
"""

SALES_FEED_BATCH = "WITH" + SILVER_CTES + f"""
SELECT * FROM silver WHERE timezone('UTC', CAST(order_date AS TIMESTAMP)) > {SALES_FEED_MARK}
"""

SALES_FEED_ADVANCE = "WITH" + SILVER_CTES + f"""
, b AS (SELECT * FROM silver WHERE timezone('UTC', CAST(order_date AS TIMESTAMP)) > {SALES_FEED_MARK})
SELECT 'sales_feed' AS source_name, {SALES_FEED_MARK} AS old_watermark,
       greatest({SALES_FEED_MARK}, coalesce((SELECT max(timezone('UTC', CAST(order_date AS TIMESTAMP))) FROM b), {SALES_FEED_MARK})) AS new_watermark,
       (SELECT count(*) FROM b)::BIGINT AS batch_rows, TIMESTAMPTZ '2026-03-15 02:00:00+00' AS updated_at
"""

_TARGET = silver_ctes("early_lines", "2026-02-01 02:00:00+00").replace("silver AS (", "target AS (").replace(
    "ranked AS (", "ranked_t AS ("
).replace("FROM ranked WHERE", "FROM ranked_t WHERE").replace("staged AS (", "staged_t AS (").replace(
    "FROM staged\n", "FROM staged_t\n"
).replace("trimmed AS (", "trimmed_t AS (").replace("FROM trimmed\n", "FROM trimmed_t\n").replace(
    "typed AS (", "typed_t AS ("
).replace("FROM typed\n", "FROM typed_t\n").replace("classified AS (", "classified_t AS (").replace(
    "FROM classified WHERE", "FROM classified_t WHERE"
)

SILVER_AFTER_UPSERT = (
    "WITH early_lines AS (SELECT * FROM feed_lines WHERE _ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'),"
    + _TARGET
    + ","
    + SILVER_CTES
    + f"""
, batch AS (SELECT * FROM silver WHERE timezone('UTC', CAST(order_date AS TIMESTAMP)) > {SALES_FEED_MARK})
SELECT * FROM target WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL SELECT * FROM batch
"""
)

LATE_ORDERS_PER_MONTH = "WITH" + SILVER_CTES + f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*)::BIGINT AS orders, sum(units_sold)::BIGINT AS units
FROM silver WHERE timezone('UTC', CAST(order_date AS TIMESTAMP)) <= {SALES_FEED_MARK} GROUP BY 1
"""
