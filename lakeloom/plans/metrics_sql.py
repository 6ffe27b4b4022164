"""Reference SQL (DuckDB dialect) stating what the observability jobs return."""

from lakeloom.plans.sales_sql import GOLD_CTES

LAST_30_DAYS_TASK_HISTORY = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS run_day, task_id, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS succeeded, count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_duration_secs,
       sum(records_processed)::BIGINT AS records_processed
FROM task_runs
WHERE started_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2
"""

LAST_30_DAYS_PASS_RATES = """
WITH l AS (
  SELECT DISTINCT * FROM check_results
  WHERE snapshot_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND snapshot_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS check_day, test_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'pass')::BIGINT AS passes,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'fail')::BIGINT AS failures,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'error')::BIGINT AS errors,
       (count(*) FILTER (WHERE lower(trim(status, ' ')) = 'pass'))::DOUBLE / count(*) AS pass_rate
FROM l GROUP BY 1, 2
"""

SLOW_RUNS_OVER_TWICE_HISTORY = """
WITH t AS (
  SELECT run_id, task_id, started_at, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_secs
  FROM task_runs WHERE started_at IS NOT NULL AND finished_at IS NOT NULL),
h AS (
  SELECT *, avg(duration_secs) OVER w AS hist, count(*) OVER w AS n
  FROM t WINDOW w AS (PARTITION BY task_id ORDER BY started_at, run_id COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, task_id, started_at, duration_secs, hist AS historical_avg_secs FROM h WHERE n > 0 AND duration_secs > 2 * hist
"""

RETAINED_CHECK_LOG = """
SELECT * FROM check_results WHERE snapshot_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

FEED_FRESHNESS = """
WITH f AS (
  SELECT split_part(path, '/', 2) AS source_name, max(modification_time) AS last_ts FROM landing_files
  WHERE starts_with(path, 'source/') AND len(string_split(path, '/')) >= 3 GROUP BY 1),
g AS (
  SELECT f.source_name, max(r.finished_at) AS gold_ts FROM f JOIN task_runs r
    ON r.task_id = 'gold_build' AND r.status = 'success' AND ends_with(r.dag_run_id, '__' || f.source_name)
  GROUP BY 1),
j AS (
  SELECT f.source_name, f.last_ts, g.gold_ts,
    (epoch_us(CASE WHEN g.gold_ts >= f.last_ts THEN g.gold_ts ELSE TIMESTAMPTZ '2026-04-01 00:00:00+00' END) - epoch_us(f.last_ts)) / 3.6e9 AS lag
  FROM f LEFT JOIN g ON g.source_name = f.source_name)
SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS measured_at, source_name, last_ts AS last_source_file_ts,
       gold_ts AS gold_layer_updated_at, lag AS freshness_lag_hours, lag > 24 AS is_stale
FROM j
"""

LAYER_ROW_COUNT_SNAPSHOT = "WITH" + GOLD_CTES + """
SELECT TIMESTAMPTZ '2026-03-15 03:00:00+00' AS snapshot_at, layer, table_name, n::BIGINT AS row_count FROM (
  SELECT 'bronze' AS layer, 'raw_sales_records' AS table_name, (SELECT count(*) FROM feed_lines) AS n
  UNION ALL SELECT 'silver', 'silver_sales_records', (SELECT count(*) FROM silver)
  UNION ALL SELECT 'silver', 'silver_rejection_log', (SELECT count(*) FROM classified WHERE reason IS NOT NULL)
  UNION ALL SELECT 'gold', 'dim_' || dimension, count(*) FROM keyed GROUP BY dimension
  UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact))
"""
