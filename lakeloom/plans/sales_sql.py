"""Reference SQL (DuckDB dialect) stating what the sales jobs return.

Each constant is a complete query over the platform's tables registered as
views under their names. The test suite runs them in DuckDB and compares
with the Spark jobs; they are a second, independent statement of the rules.
"""

# Parsed bronze lines with their first broken rule (NULL when valid).
CLASSIFIED_TEMPLATE = r"""
staged AS (
  SELECT _source_file, _ingested_at, _row_number, raw_line, string_split(raw_line, ',') AS p
  FROM {source}
), trimmed AS (
  SELECT _source_file, _ingested_at, _row_number, raw_line,
    trim(coalesce(p[1], ''), ' ') AS region_raw,
    trim(coalesce(p[2], ''), ' ') AS country_raw,
    trim(coalesce(p[3], ''), ' ') AS item_type_raw,
    trim(coalesce(p[4], ''), ' ') AS sales_channel,
    trim(coalesce(p[5], ''), ' ') AS order_date_txt,
    trim(coalesce(p[6], ''), ' ') AS order_id,
    trim(coalesce(p[7], ''), ' ') AS ship_date_txt,
    trim(coalesce(p[8], ''), ' ') AS units_txt,
    trim(coalesce(p[9], ''), ' ') AS price_txt,
    trim(coalesce(p[10], ''), ' ') AS cost_txt,
    trim(coalesce(p[11], ''), ' ') AS branch_raw,
    trim(coalesce(p[12], ''), ' ') AS category_raw
  FROM staged
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date_txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(order_date_txt, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(order_date_txt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(order_date_txt, '%m/%d/%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(ship_date_txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(ship_date_txt, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(ship_date_txt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(ship_date_txt, '%m/%d/%Y')::DATE END AS ship_date,
    CASE WHEN regexp_full_match(units_txt, '[+-]?[0-9]+') THEN try_cast(units_txt AS INTEGER) END AS units_sold,
    CASE WHEN regexp_full_match(price_txt, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price_txt AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN regexp_full_match(cost_txt, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(cost_txt AS DECIMAL(10,2)) END AS unit_cost
  FROM trimmed
), classified AS (
  SELECT *,
    CASE WHEN order_id = '' THEN 'NULL or empty order_id'
         WHEN order_date IS NULL THEN 'Invalid order_date format (expected DATE)'
         WHEN units_sold IS NULL THEN 'Invalid units_sold format (not parseable to INTEGER)'
         WHEN units_sold <= 0 THEN 'units_sold must be greater than 0' END AS reason
  FROM typed
)"""

# Silver: the latest valid row per order id.
SILVER_TEMPLATE = CLASSIFIED_TEMPLATE + r""", ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _source_file DESC, _row_number DESC) AS rn
  FROM classified WHERE reason IS NULL
), silver AS (
  SELECT order_id, order_date, ship_date, country_raw, region_raw, item_type_raw, sales_channel,
         branch_raw, category_raw, units_sold, unit_price, unit_cost, _source_file,
         TIMESTAMPTZ '{loaded_at}' AS _loaded_at
  FROM ranked WHERE rn = 1
)"""


def silver_ctes(source: str = "feed_lines", loaded_at: str = "2026-03-15 02:00:00+00") -> str:
    """CTEs ending in ``silver`` over the bronze rows of ``source``."""
    return SILVER_TEMPLATE.format(source=source, loaded_at=loaded_at)


CLASSIFIED_CTES = CLASSIFIED_TEMPLATE.format(source="feed_lines")
SILVER_CTES = silver_ctes()

# Dimension members, name lookups and the fact.
GOLD_CTES = SILVER_CTES + r""", members AS (
  SELECT replace(list_file, '.csv', '') AS dimension,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS member_id,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS member_name
  FROM list_lines
  WHERE line_no > 1 AND list_file IN ('branch.csv', 'category.csv', 'channel.csv', 'country.csv', 'product.csv', 'region.csv')
), keyed AS (
  SELECT dimension, CASE WHEN member_id = '-1' THEN '-1' ELSE md5(member_id) END AS member_key, member_id, member_name
  FROM members
), lookup AS (
  SELECT dimension, trim(member_name, ' ') AS match_name,
         arg_min(member_key, try_cast(member_id AS BIGINT)) AS member_key
  FROM keyed WHERE member_name IS NOT NULL GROUP BY 1, 2
), names AS (
  SELECT dimension, member_key, CASE WHEN member_key = '-1' THEN 'Unknown' ELSE trim(member_name, ' ') END AS display_name
  FROM keyed
), fact AS (
  SELECT s.order_id, s.order_date, s.ship_date,
    coalesce(c.member_key, '-1') AS country_key, coalesce(r.member_key, '-1') AS region_key,
    coalesce(p.member_key, '-1') AS product_key, coalesce(h.member_key, '-1') AS channel_key,
    coalesce(b.member_key, '-1') AS branch_key, coalesce(g.member_key, '-1') AS category_key,
    s.units_sold, s.unit_price, s.unit_cost,
    try_cast(s.units_sold * s.unit_price AS DECIMAL(14,2)) AS total_revenue,
    try_cast(s.units_sold * s.unit_cost AS DECIMAL(14,2)) AS total_cost,
    s._loaded_at
  FROM silver s
  LEFT JOIN lookup c ON c.dimension = 'country' AND c.match_name = trim(s.country_raw, ' ')
  LEFT JOIN lookup r ON r.dimension = 'region' AND r.match_name = trim(s.region_raw, ' ')
  LEFT JOIN lookup p ON p.dimension = 'product' AND p.match_name = trim(s.item_type_raw, ' ')
  LEFT JOIN lookup h ON h.dimension = 'channel' AND h.match_name = trim(s.sales_channel, ' ')
  LEFT JOIN lookup b ON b.dimension = 'branch' AND b.match_name = trim(s.branch_raw, ' ')
  LEFT JOIN lookup g ON g.dimension = 'category' AND g.match_name = trim(s.category_raw, ' ')
)"""

FEED_FIELDS = r"""
WITH staged AS (SELECT *, string_split(raw_line, ',') AS p FROM feed_lines)
SELECT _source_file, _ingested_at, _row_number, raw_line,
  coalesce(p[1], '') AS region_raw, coalesce(p[2], '') AS country_raw, coalesce(p[3], '') AS item_type_raw,
  coalesce(p[4], '') AS sales_channel_raw, coalesce(p[5], '') AS order_date_raw, coalesce(p[6], '') AS order_id_raw,
  coalesce(p[7], '') AS ship_date_raw, coalesce(p[8], '') AS units_sold_raw, coalesce(p[9], '') AS unit_price_raw,
  coalesce(p[10], '') AS unit_cost_raw, coalesce(p[11], '') AS branch_raw, coalesce(p[12], '') AS category_raw
FROM staged
"""

TYPED_FEED_FIELDS = "WITH" + CLASSIFIED_CTES + r"""
SELECT _source_file, _ingested_at, _row_number, order_id, order_date, ship_date, units_sold, unit_price, unit_cost
FROM classified
"""

VALID_SALES_ROWS = "WITH" + CLASSIFIED_CTES + r"""
SELECT _source_file, _ingested_at, _row_number, order_id, order_date, ship_date, units_sold, unit_price, unit_cost
FROM classified WHERE reason IS NULL
"""

LATEST_PER_ORDER = "WITH" + SILVER_CTES + r"""
SELECT r.order_id, r._source_file, r._ingested_at, r._row_number, c.valid_copies
FROM ranked r JOIN (SELECT order_id, count(*) AS valid_copies FROM classified WHERE reason IS NULL GROUP BY 1) c USING (order_id)
WHERE r.rn = 1
"""

SILVER_SALES_ROWS = "WITH" + SILVER_CTES + " SELECT * FROM silver"

REJECTED_LINES = "WITH" + CLASSIFIED_CTES + r"""
SELECT _source_file AS source_file, _row_number AS row_number, raw_line AS raw_data, reason AS rejection_reason,
       TIMESTAMPTZ '2026-03-15 02:00:00+00' AS rejected_at
FROM classified WHERE reason IS NOT NULL
"""

STRICT_REJECTED_LINES = "WITH" + CLASSIFIED_CTES + r"""
, strict AS (
  SELECT *, coalesce(reason,
    CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'Invalid unit_price (NULL or negative)'
         WHEN unit_cost IS NULL OR unit_cost < 0 THEN 'Invalid unit_cost (NULL or negative)'
         WHEN ship_date IS NOT NULL AND ship_date < order_date THEN 'ship_date before order_date' END) AS strict_reason
  FROM classified
)
SELECT _source_file AS source_file, _row_number AS row_number, raw_line AS raw_data, strict_reason AS rejection_reason,
       TIMESTAMPTZ '2026-03-15 02:00:00+00' AS rejected_at
FROM strict WHERE strict_reason IS NOT NULL
"""

DIMENSION_MEMBERS = "WITH" + GOLD_CTES + " SELECT dimension, member_key, member_id, member_name FROM keyed"

SALES_FACT_ROWS = "WITH" + GOLD_CTES + " SELECT * FROM fact"

MONTHLY_REVENUE_BY_COUNTRY = "WITH" + GOLD_CTES + r"""
SELECT n.display_name AS country_name, date_trunc('month', f.order_date)::DATE AS order_month,
       CAST(sum(f.total_revenue) AS DECIMAL(24,2)) AS revenue, count(*)::BIGINT AS orders
FROM fact f LEFT JOIN names n ON n.dimension = 'country' AND n.member_key = f.country_key
GROUP BY 1, 2
"""

COUNTRY_SHIP_KEYS = "WITH" + SILVER_CTES + r"""
, pairs AS (SELECT DISTINCT country_raw, ship_date FROM silver)
SELECT country_raw, ship_date,
  CASE WHEN coalesce(country_raw, 'Unknown') = 'Unknown' THEN '-1' ELSE md5(coalesce(country_raw, 'Unknown')) END AS key_country,
  CASE WHEN coalesce(country_raw, 'Unknown') || '-' || coalesce(strftime(ship_date, '%Y-%m-%d'), 'Unknown') = 'Unknown' THEN '-1'
       ELSE md5(coalesce(country_raw, 'Unknown') || '-' || coalesce(strftime(ship_date, '%Y-%m-%d'), 'Unknown')) END AS key_country_ship
FROM pairs
"""

ORDER_IDENTITY_KEYS = "WITH" + SILVER_CTES + r"""
SELECT order_id, order_date, (row_number() OVER (ORDER BY order_date, order_id COLLATE "C"))::BIGINT AS sales_key
FROM silver
"""


def _revenue_by(dimension: str, key: str, name: str) -> str:
    return "WITH" + GOLD_CTES + f"""
SELECT n.display_name AS {name}, CAST(sum(f.total_revenue) AS DECIMAL(24,2)) AS revenue, count(*)::BIGINT AS orders
FROM fact f LEFT JOIN names n ON n.dimension = '{dimension}' AND n.member_key = f.{key}
GROUP BY 1
"""


REVENUE_BY_COUNTRY = _revenue_by("country", "country_key", "country_name")
REVENUE_BY_PRODUCT = _revenue_by("product", "product_key", "product_name")
REVENUE_BY_CHANNEL = _revenue_by("channel", "channel_key", "channel_name")

MONTHLY_SALES_TREND = "WITH" + GOLD_CTES + r"""
SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS revenue,
       sum(units_sold)::BIGINT AS units, count(*)::BIGINT AS orders
FROM fact GROUP BY 1
"""

SLICED_SALES = "WITH" + GOLD_CTES + r"""
, sliced AS (
  SELECT c.display_name AS country_name, p.display_name AS product_name, f.*
  FROM fact f
  JOIN names c ON c.dimension = 'country' AND c.member_key = f.country_key
  JOIN names p ON p.dimension = 'product' AND p.member_key = f.product_key
  JOIN names h ON h.dimension = 'channel' AND h.member_key = f.channel_key
  WHERE f.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
    AND c.display_name IN ('Norvania', 'Belland', 'Éloria')
    AND p.display_name IN ('Desk Lamps', 'Tea Kettles')
    AND h.display_name IN ('Online')
), totals AS (
  SELECT country_name, product_name, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS revenue,
         CAST(sum(total_cost) AS DECIMAL(24,2)) AS cost, sum(units_sold)::BIGINT AS units, count(*)::BIGINT AS orders
  FROM sliced GROUP BY 1, 2
)
SELECT *, CASE WHEN revenue IS NOT NULL THEN format('{:,.2f}', revenue) END AS revenue_display,
          CASE WHEN cost IS NOT NULL THEN format('{:,.2f}', cost) END AS cost_display
FROM totals
"""
