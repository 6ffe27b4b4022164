"""Reference SQL (DuckDB dialect) stating what the file-ingest jobs return."""

STEM = r"regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(.)[.][^.]*$', '\1')"

FILES_SINCE_LOGICAL_DATE = """
SELECT path, modification_time FROM landing_files WHERE modification_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""

FILE_DIGESTS = """
SELECT path, octet_length(content)::BIGINT AS size_bytes, lower(sha256(content)) AS checksum_sha256 FROM landing_files
"""

LANDING_PATHS_AT_NOW = f"""
SELECT path, 'sales/2026/03/15/' || {STEM} || '_20260315_143045.csv' AS landing_path FROM landing_files
"""

FILE_RESTART_STATES = """
WITH f AS (SELECT path, lower(sha256(content)) AS cs FROM landing_files),
j AS (
  SELECT f.path, f.cs,
    bool_or(l.status = 'success' AND l.checksum_sha256 = f.cs) AS done,
    bool_or(l.status = 'success') AS succeeded,
    count(l.source_filename) AS matches, max(l.ingested_at) AS last_attempt_at
  FROM f LEFT JOIN ingest_log l ON l.source_filename = f.path GROUP BY 1, 2)
SELECT path, cs AS checksum_sha256,
  CASE WHEN coalesce(done, false) THEN 'done' WHEN coalesce(succeeded, false) THEN 'changed'
       WHEN matches > 0 THEN 'retry' ELSE 'new' END AS state,
  last_attempt_at
FROM j
"""

LANDED_AUDIT_ROWS = f"""
WITH f AS (
  SELECT path, content, lower(sha256(content)) AS cs FROM landing_files
  WHERE modification_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00')
SELECT path AS source_filename, 'sales/2026/03/15/' || {STEM} || '_20260315_020000.csv' AS bronze_path,
       octet_length(content)::BIGINT AS file_size_bytes, cs AS checksum_sha256,
       TIMESTAMPTZ '2026-03-15 02:00:00+00' AS ingested_at, 'success' AS status, NULL::VARCHAR AS error_message
FROM f
WHERE NOT EXISTS (
  SELECT 1 FROM ingest_log l WHERE l.status = 'success' AND l.source_filename = f.path AND l.checksum_sha256 = f.cs)
"""

INGEST_RUN_SUMMARY = f"""
WITH a AS ({LANDED_AUDIT_ROWS})
SELECT count(*)::BIGINT AS files_processed,
       coalesce(sum(file_size_bytes) FILTER (WHERE status = 'success'), 0)::BIGINT AS total_bytes,
       coalesce(list_sort(list(source_filename) FILTER (WHERE status = 'failed')), []::VARCHAR[]) AS failed_files
FROM a
"""
