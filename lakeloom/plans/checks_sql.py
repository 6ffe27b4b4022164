"""Reference SQL (DuckDB dialect) stating what the quality checks return."""

from lakeloom.plans.sales_sql import CLASSIFIED_CTES, GOLD_CTES, SILVER_CTES

DUPLICATE_KEY_VALUES = "WITH" + GOLD_CTES + r"""
SELECT 'silver_order_id' AS check_name, order_id AS key_value, count(*)::BIGINT AS occurrences
FROM silver WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'product_name', trim(member_name, ' '), count(*)::BIGINT
FROM keyed WHERE dimension = 'product' AND member_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'sales_line', SalesOrderNumber || '|' || CAST(SalesOrderLineNumber AS VARCHAR), count(*)::BIGINT
FROM internet_sales WHERE SalesOrderNumber IS NOT NULL AND SalesOrderLineNumber IS NOT NULL
GROUP BY SalesOrderNumber, SalesOrderLineNumber HAVING count(*) > 1
"""

SILVER_NULL_COUNTS = "WITH" + SILVER_CTES + r"""
, c AS (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE units_sold IS NULL) AS units_sold, count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
         count(*) FILTER (WHERE unit_cost IS NULL) AS unit_cost FROM silver)
SELECT column_name, null_rows::BIGINT AS null_rows, null_rows = 0 AS passed
FROM c UNPIVOT (null_rows FOR column_name IN (order_id, order_date, units_sold, unit_price, unit_cost))
"""

UNITS_OUT_OF_RANGE = "WITH" + SILVER_CTES + r"""
SELECT order_id, units_sold FROM silver WHERE units_sold < 1 OR units_sold > 10000
"""

SILVER_ROW_CONSTRAINT_VIOLATIONS = "WITH" + SILVER_CTES + r"""
, r AS (
  SELECT order_id, units_sold, unit_price, unit_cost,
    CASE WHEN units_sold <= 0 THEN 'units_sold > 0' WHEN unit_price < 0 THEN 'unit_price >= 0'
         WHEN unit_cost < 0 THEN 'unit_cost >= 0' END AS rule
  FROM silver)
SELECT * FROM r WHERE rule IS NOT NULL
"""

REQUIRED_COLUMN_NULLS = "WITH" + GOLD_CTES + r"""
, dims AS (
  SELECT dimension, member_key, member_name FROM keyed),
counts AS (
  SELECT 'silver_sales_records' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n FROM silver
  UNION ALL SELECT 'silver_sales_records', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM silver
  UNION ALL SELECT 'silver_sales_records', 'units_sold', count(*) FILTER (WHERE units_sold IS NULL) FROM silver
  UNION ALL SELECT 'silver_sales_records', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM silver
  UNION ALL SELECT 'silver_sales_records', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM silver
  UNION ALL SELECT 'fact_sales', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'units_sold', count(*) FILTER (WHERE units_sold IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM fact
  UNION ALL SELECT 'dim_' || dimension, dimension || '_key', count(*) FILTER (WHERE member_key IS NULL) FROM dims GROUP BY dimension
  UNION ALL SELECT 'dim_country', 'country_name', count(*) FILTER (WHERE member_name IS NULL) FROM dims WHERE dimension = 'country'
  UNION ALL SELECT 'dim_product', 'item_type', count(*) FILTER (WHERE member_name IS NULL) FROM dims WHERE dimension = 'product'
  UNION ALL SELECT 'dim_category', 'c_name', count(*) FILTER (WHERE member_name IS NULL) FROM dims WHERE dimension = 'category'
  UNION ALL SELECT 'dim_channel', 'sales_channel', count(*) FILTER (WHERE member_name IS NULL) FROM dims WHERE dimension = 'channel')
SELECT table_name, column_name, n::BIGINT AS null_rows FROM counts WHERE n > 0
"""

ORPHAN_FACT_KEY_VALUES = "WITH" + GOLD_CTES + r"""
, long AS (
  SELECT 'country' AS dimension, country_key AS key_value FROM fact UNION ALL SELECT 'region', region_key FROM fact
  UNION ALL SELECT 'product', product_key FROM fact UNION ALL SELECT 'channel', channel_key FROM fact
  UNION ALL SELECT 'branch', branch_key FROM fact UNION ALL SELECT 'category', category_key FROM fact)
SELECT l.dimension, l.key_value, count(*)::BIGINT AS fact_rows
FROM long l
WHERE l.key_value <> '-1' AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.dimension = l.dimension AND k.member_key = l.key_value)
GROUP BY 1, 2
"""

SHIPPED_BEFORE_ORDERED = "WITH" + GOLD_CTES + r"""
SELECT order_id, order_date, ship_date, (order_date - ship_date)::INT AS days_early FROM fact WHERE ship_date < order_date
"""

AMOUNT_MISMATCHES = "WITH" + GOLD_CTES + r"""
, checks AS (
  SELECT 'revenue' AS check_name, order_id AS row_key, total_revenue AS stored, units_sold * unit_price AS computed FROM fact
  UNION ALL SELECT 'cost', order_id, total_cost, units_sold * unit_cost FROM fact
  UNION ALL SELECT 'extended_amount', SalesOrderNumber || '|' || CAST(SalesOrderLineNumber AS VARCHAR), ExtendedAmount,
                   OrderQuantity * UnitPrice FROM internet_sales
  UNION ALL SELECT 'total_product_cost', SalesOrderNumber || '|' || CAST(SalesOrderLineNumber AS VARCHAR), TotalProductCost,
                   OrderQuantity * ProductStandardCost FROM internet_sales)
SELECT check_name, row_key, try_cast(stored AS DECIMAL(19,4)) AS stored, try_cast(computed AS DECIMAL(19,4)) AS computed
FROM checks WHERE abs(stored - computed) >= 0.01
"""

SILVER_QUALITY_REPORT = "WITH" + SILVER_CTES + r"""
, s AS (
  SELECT count(*) AS rows_, count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE order_date IS NULL) AS null_dates, count(*) FILTER (WHERE units_sold <= 0) AS not_positive,
         count(*) FILTER (WHERE country_raw <> trim(country_raw, ' ')) AS untrimmed,
         count(*) FILTER (WHERE NOT regexp_full_match(CAST(units_sold AS VARCHAR), '[0-9]+')) AS not_integer
  FROM silver),
r AS (SELECT count(*) AS rejects FROM classified WHERE reason IS NOT NULL)
SELECT 'Test: silver_sales_records has records' AS test_name, CASE WHEN rows_ > 0 THEN 'PASS' ELSE 'FAIL' END AS result, rows_::BIGINT AS record_count FROM s
UNION ALL SELECT 'Test: all order_ids are NOT NULL', CASE WHEN null_ids = 0 THEN 'PASS' ELSE 'FAIL' END, null_ids::BIGINT FROM s
UNION ALL SELECT 'Test: all order_dates are NOT NULL', CASE WHEN null_dates = 0 THEN 'PASS' ELSE 'FAIL' END, null_dates::BIGINT FROM s
UNION ALL SELECT 'Test: all units_sold are > 0', CASE WHEN not_positive = 0 THEN 'PASS' ELSE 'FAIL' END, not_positive::BIGINT FROM s
UNION ALL SELECT 'Test: no leading/trailing whitespace in country_raw', CASE WHEN untrimmed = 0 THEN 'PASS' ELSE 'FAIL' END, untrimmed::BIGINT FROM s
UNION ALL SELECT 'Test: units_sold is of INTEGER type', CASE WHEN not_integer = 0 THEN 'PASS' ELSE 'FAIL' END, not_integer::BIGINT FROM s
UNION ALL SELECT 'Test: rejection_log contains rejected records', CASE WHEN rejects > 0 THEN 'PASS' ELSE 'FAIL' END, rejects::BIGINT FROM r
"""

DIMENSION_KEY_PROBLEMS = "WITH" + GOLD_CTES + r"""
, d AS (
  SELECT dimension AS dim, member_key AS k, member_name AS a FROM keyed
  UNION ALL SELECT 'cube_products', CAST(ProductKey AS VARCHAR), EnglishProductName FROM cube_products
  UNION ALL SELECT 'cube_customers', CAST(CustomerKey AS VARCHAR), EmailAddress FROM cube_customers
  UNION ALL SELECT 'territories', CAST(SalesTerritoryKey AS VARCHAR), SalesTerritoryCountry FROM territories),
per_key AS (SELECT dim, k, count(*) AS n, count(DISTINCT a) AS attrs FROM d WHERE k IS NOT NULL GROUP BY 1, 2),
problems AS (
  SELECT dim, 'null_key' AS problem, count(*) FILTER (WHERE k IS NULL) AS c FROM d GROUP BY 1
  UNION ALL SELECT dim, 'duplicate_key', count(*) FILTER (WHERE n > 1) FROM per_key GROUP BY 1
  UNION ALL SELECT dim, 'conflicting_attribute', count(*) FILTER (WHERE attrs > 1) FROM per_key GROUP BY 1)
SELECT dim AS dimension, problem, c::BIGINT AS count FROM problems WHERE c > 0
"""

STUCK_WATERMARKS = r"""
SELECT source_name, watermark_ts FROM watermarks WHERE watermark_ts <= TIMESTAMPTZ '1970-01-01 00:00:00+00'
"""

UNACCEPTED_STATUS_VALUES = r"""
SELECT 'ingest_log' AS table_name, 'status' AS column_name, status AS value, count(*)::BIGINT AS row_count
FROM ingest_log WHERE status IS NOT NULL AND status NOT IN ('success', 'failed') GROUP BY 3
UNION ALL
SELECT 'check_results', 'status', status, count(*)::BIGINT
FROM check_results WHERE status IS NOT NULL AND status NOT IN ('pass', 'fail', 'error') GROUP BY 3
"""

REFERENCE_LIST_AUDIT = r"""
WITH l AS (
  SELECT list_file, line_no, line,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS id,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS name
  FROM list_lines),
expected AS (
  SELECT * FROM (VALUES ('branch.csv', 'B_ID,B_Name'), ('category.csv', 'C_ID,C_Name'), ('channel.csv', 'S_ID,S_Channel'),
                        ('country.csv', 'C_ID,Country'), ('product.csv', 'I_ID,I_Type'), ('region.csv', 'R_ID,Region')) v(f, h)),
agg AS (
  SELECT l.list_file,
    coalesce(bool_or(l.line_no = 1 AND l.line = e.h), false) AS header_ok,
    count(*) FILTER (WHERE l.line_no > 1) AS data_rows,
    coalesce(bool_or(l.line_no > 1 AND (l.id = '-1' OR l.name = 'Unknown')), false) AS has_unknown,
    count(*) FILTER (WHERE l.line_no > 1 AND NOT coalesce(l.name = 'Unknown', false)) AS member_rows
  FROM l LEFT JOIN expected e ON e.f = l.list_file GROUP BY 1)
SELECT list_file, header_ok, has_unknown, member_rows::BIGINT AS member_rows, header_ok AND data_rows > 0 AND has_unknown AS ok,
  CASE WHEN NOT header_ok THEN 'Headers mismatch' WHEN data_rows = 0 THEN 'File is empty'
       WHEN NOT has_unknown THEN 'Missing Unknown sentinel row'
       ELSE 'OK - ' || member_rows || ' data rows + 1 Unknown sentinel row' END AS message
FROM agg
"""

UNKNOWN_MEMBER_FALLBACKS = "WITH" + GOLD_CTES + r"""
, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE country_key = '-1') AS country, count(*) FILTER (WHERE region_key = '-1') AS region,
    count(*) FILTER (WHERE product_key = '-1') AS product, count(*) FILTER (WHERE channel_key = '-1') AS channel,
    count(*) FILTER (WHERE branch_key = '-1') AS branch, count(*) FILTER (WHERE category_key = '-1') AS category
  FROM fact)
SELECT dimension, misses::BIGINT AS misses, n::BIGINT AS fact_rows, CASE WHEN n > 0 THEN misses::DOUBLE / n END AS miss_rate
FROM c UNPIVOT (misses FOR dimension IN (country, region, product, channel, branch, category))
"""

GATE_CHECK_FAILURES = "WITH" + GOLD_CTES + r"""
, f AS (
  SELECT 'silver_not_null' AS check_name,
         (SELECT count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE order_date IS NULL)
               + count(*) FILTER (WHERE units_sold IS NULL) + count(*) FILTER (WHERE unit_price IS NULL)
               + count(*) FILTER (WHERE unit_cost IS NULL) FROM silver) AS failures
  UNION ALL SELECT 'silver_unique', (SELECT count(*) FROM (SELECT order_id FROM silver GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'units_range', (SELECT count(*) FROM silver WHERE units_sold < 1 OR units_sold > 10000)
  UNION ALL SELECT 'price_cost', (SELECT count(*) FROM silver WHERE units_sold <= 0 OR unit_price < 0 OR unit_cost < 0)
  UNION ALL SELECT 'orphan_keys', (
    SELECT count(*) FROM (
      SELECT 'country' AS d, country_key AS k FROM fact UNION ALL SELECT 'region', region_key FROM fact
      UNION ALL SELECT 'product', product_key FROM fact UNION ALL SELECT 'channel', channel_key FROM fact
      UNION ALL SELECT 'branch', branch_key FROM fact UNION ALL SELECT 'category', category_key FROM fact) l
    WHERE l.k <> '-1' AND NOT EXISTS (SELECT 1 FROM keyed x WHERE x.dimension = l.d AND x.member_key = l.k))
  UNION ALL SELECT 'ship_before_order', (SELECT count(*) FROM fact WHERE ship_date < order_date)
  UNION ALL SELECT 'amounts', (SELECT count(*) FROM fact WHERE abs(total_revenue - units_sold * unit_price) >= 0.01)
                            + (SELECT count(*) FROM fact WHERE abs(total_cost - units_sold * unit_cost) >= 0.01))
SELECT check_name, failures::BIGINT AS failures, failures = 0 AS passed, (SELECT bool_and(failures = 0) FROM f) AS published FROM f
"""

REJECTIONS_PER_REASON_AND_DAY = "WITH" + CLASSIFIED_CTES + r"""
SELECT reason AS rejection_reason, CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_day, count(*)::BIGINT AS rejected_lines,
       count(DISTINCT _source_file)::BIGINT AS source_files
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2
"""

REJECTIONS_PER_FEED_AND_DAY = "WITH" + CLASSIFIED_CTES + r"""
, f AS (SELECT bronze_path, CASE WHEN source_filename LIKE 'source/%' AND len(string_split(source_filename, '/')) >= 3
        THEN string_split(source_filename, '/')[2] END AS feed FROM bronze_files)
SELECT feed, CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_day,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected_lines, count(*)::BIGINT AS total_lines
FROM classified LEFT JOIN f ON bronze_path = _source_file GROUP BY 1, 2 HAVING count(*) FILTER (WHERE reason IS NOT NULL) > 0
"""

FEED_FILE_PROFILE = "WITH" + CLASSIFIED_CTES + r"""
SELECT _source_file AS source_file, min(_ingested_at) AS first_ingested_at, count(DISTINCT _ingested_at)::BIGINT AS loads,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected_lines,
       count(DISTINCT order_id) FILTER (WHERE reason IS NULL)::BIGINT AS distinct_orders,
       min(order_date) FILTER (WHERE reason IS NULL) AS min_order_date, max(order_date) FILTER (WHERE reason IS NULL) AS max_order_date
FROM classified GROUP BY 1
"""

RESENT_ORDERS_WITH_CHANGES = "WITH" + CLASSIFIED_CTES + r"""
, v AS (SELECT * FROM classified WHERE reason IS NULL)
SELECT order_id, count(*)::BIGINT AS valid_copies,
       count(DISTINCT (order_date, ship_date, country_raw, region_raw, item_type_raw, sales_channel, branch_raw,
                       category_raw, units_sold, unit_price, unit_cost))::BIGINT AS versions,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM v GROUP BY 1 HAVING versions > 1
"""
