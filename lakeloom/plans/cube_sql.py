"""Reference SQL (DuckDB dialect) stating what the sales-cube jobs return."""

CUBE_MEASURE_TOTALS = r"""
SELECT t.SalesTerritoryGroup AS territory_group, p.ProductCategoryName AS product_category,
  sum(s.RevisionNumber)::BIGINT AS revision_number, sum(s.OrderQuantity)::BIGINT AS order_quantity,
  CAST(sum(s.UnitPrice) AS DECIMAL(29,4)) AS unit_price, CAST(sum(s.ExtendedAmount) AS DECIMAL(29,4)) AS extended_amount,
  sum(s.UnitPriceDiscountPct)::DOUBLE AS discount_pct, sum(s.DiscountAmount)::DOUBLE AS discount_amount,
  CAST(sum(s.ProductStandardCost) AS DECIMAL(29,4)) AS standard_cost, CAST(sum(s.TotalProductCost) AS DECIMAL(29,4)) AS total_product_cost,
  CAST(sum(s.SalesAmount) AS DECIMAL(29,4)) AS sales_amount, CAST(sum(s.TaxAmt) AS DECIMAL(29,4)) AS tax_amt,
  CAST(sum(s.Freight) AS DECIMAL(29,4)) AS freight
FROM internet_sales s
LEFT JOIN territories t ON t.SalesTerritoryKey = s.SalesTerritoryKey
LEFT JOIN cube_products p ON p.ProductKey = s.ProductKey
GROUP BY 1, 2
"""

MEASURE_GROUP_COUNTS = r"""
WITH s AS (SELECT year(OrderDate)::INT AS y, count(*)::BIGINT AS n FROM internet_sales GROUP BY 1),
r AS (
  SELECT year(i.OrderDate)::INT AS y, count(*)::BIGINT AS n
  FROM sales_reasons r JOIN internet_sales i
    ON i.SalesOrderNumber = r.SalesOrderNumber AND i.SalesOrderLineNumber = r.SalesOrderLineNumber
  GROUP BY 1)
SELECT coalesce(s.y, r.y) AS calendar_year, s.n AS internet_sales_count, r.n AS sales_reason_count
FROM s FULL OUTER JOIN r ON s.y = r.y
"""

SALES_CUBE = r"""
WITH rows AS (
  SELECT year(s.OrderDate)::INT AS calendar_year, t.SalesTerritoryGroup AS territory_group,
         p.ProductCategoryName AS product_category, s.SalesAmount
  FROM internet_sales s
  LEFT JOIN territories t ON t.SalesTerritoryKey = s.SalesTerritoryKey
  LEFT JOIN cube_products p ON p.ProductKey = s.ProductKey)
SELECT calendar_year, territory_group, product_category,
       GROUPING(calendar_year, territory_group, product_category)::INT AS grouping_id,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount, count(*)::BIGINT AS order_lines
FROM rows GROUP BY CUBE (calendar_year, territory_group, product_category)
"""

GENDER_MEMBERS = r"""
SELECT Gender AS member, false AS is_all, count(*)::BIGINT AS customers FROM cube_customers GROUP BY Gender
UNION ALL
SELECT NULL, true, count(*)::BIGINT FROM cube_customers
"""

YEARLY_SALES_ALL_YEARS = r"""
WITH years AS (SELECT range::INT AS calendar_year FROM range(2017, 2026)),
cells AS (SELECT year(OrderDate)::INT AS calendar_year, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount
          FROM internet_sales GROUP BY 1)
SELECT y.calendar_year, c.sales_amount FROM years y LEFT JOIN cells c ON c.calendar_year = y.calendar_year
"""

YEARLY_SALES_NON_EMPTY = r"""
WITH years AS (SELECT range::INT AS calendar_year FROM range(2017, 2026)),
cells AS (SELECT year(OrderDate)::INT AS calendar_year, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount,
                 sum(OrderQuantity)::BIGINT AS order_quantity
          FROM internet_sales GROUP BY 1)
SELECT y.calendar_year, c.sales_amount, c.order_quantity
FROM years y LEFT JOIN cells c ON c.calendar_year = y.calendar_year
WHERE c.sales_amount IS NOT NULL OR c.order_quantity IS NOT NULL
"""

FIRST_NAMES_OVER_THRESHOLD = r"""
WITH j AS (SELECT c.FirstName, s.SalesAmount FROM internet_sales s LEFT JOIN cube_customers c ON c.CustomerKey = s.CustomerKey),
m AS (
  SELECT FirstName AS first_name, false AS is_all, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount FROM j GROUP BY 1
  UNION ALL
  SELECT NULL, true, CAST(sum(SalesAmount) AS DECIMAL(29,4)) FROM j)
SELECT * FROM m WHERE sales_amount > 130000
"""

YEAR_PRODUCT_CELLS = r"""
WITH c AS (SELECT year(OrderDate)::INT AS y, ProductKey, SalesAmount FROM internet_sales)
SELECT c.y AS calendar_year, c.ProductKey AS product_key, p.EnglishProductName AS product_name, false AS is_all_products,
       CAST(sum(c.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
FROM c LEFT JOIN cube_products p ON p.ProductKey = c.ProductKey GROUP BY 1, 2, 3
UNION ALL
SELECT y, NULL, NULL, true, CAST(sum(SalesAmount) AS DECIMAL(29,4)) FROM c GROUP BY 1
"""

PROFIT_MARGIN_BY_YEAR = r"""
WITH c AS (SELECT year(OrderDate)::INT AS calendar_year, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount,
                  CAST(sum(TotalProductCost) AS DECIMAL(29,4)) AS total_product_cost
           FROM internet_sales GROUP BY 1)
SELECT *, (sales_amount - total_product_cost)::DOUBLE / nullif(sales_amount::DOUBLE, 0) * 100 AS profit_margin FROM c
"""

CUSTOMER_EMAILS_IN_COUNTRY = r"""
WITH q AS (
  SELECT DISTINCT s.CustomerKey FROM internet_sales s JOIN territories t ON t.SalesTerritoryKey = s.SalesTerritoryKey
  WHERE t.SalesTerritoryCountry = 'Norvania'),
emails AS (SELECT DISTINCT EmailAddress FROM cube_customers WHERE CustomerKey IN (SELECT CustomerKey FROM q)),
per_email AS (
  SELECT c.EmailAddress, CAST(sum(s.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
  FROM cube_customers c LEFT JOIN internet_sales s ON s.CustomerKey = c.CustomerKey GROUP BY 1)
SELECT e.EmailAddress AS email_address, p.sales_amount
FROM emails e LEFT JOIN per_email p ON e.EmailAddress IS NOT DISTINCT FROM p.EmailAddress
"""

QUARTER_ONE_MONTHS = r"""
SELECT month(OrderDate)::INT AS month_number, monthname(OrderDate) AS month_name,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount
FROM internet_sales WHERE quarter(OrderDate) = 1 GROUP BY 1, 2
"""

TOP_SEVEN_PRODUCT_MEMBERS = r"""
WITH m AS (
  SELECT ProductKey AS product_key, false AS is_all, sum(SalesAmount) AS sales_amount FROM internet_sales GROUP BY 1
  UNION ALL SELECT NULL, true, sum(SalesAmount) FROM internet_sales),
n AS (SELECT m.*, p.EnglishProductName AS product_name FROM m LEFT JOIN cube_products p ON p.ProductKey = m.product_key),
r AS (SELECT row_number() OVER (ORDER BY sales_amount DESC, product_name COLLATE "C" ASC NULLS FIRST, product_key ASC NULLS FIRST)::INT AS rank, *
      FROM n)
SELECT rank, product_key, product_name, is_all, CAST(sales_amount AS DECIMAL(29,4)) AS sales_amount FROM r WHERE rank <= 7
"""

PRODUCT_MEMBERS_BY_SALES = r"""
WITH sold AS (SELECT ProductKey, sum(SalesAmount) AS s FROM internet_sales GROUP BY 1),
m AS (
  SELECT p.ProductKey AS product_key, p.EnglishProductName AS product_name, false AS is_all, sold.s AS sales_amount
  FROM cube_products p LEFT JOIN sold ON sold.ProductKey = p.ProductKey
  UNION ALL SELECT NULL, NULL, true, (SELECT sum(SalesAmount) FROM internet_sales))
SELECT row_number() OVER (ORDER BY is_all DESC, sales_amount DESC NULLS LAST, product_name COLLATE "C" ASC NULLS FIRST,
                                   product_key ASC NULLS FIRST)::BIGINT AS pos,
       product_key, product_name, is_all, CAST(sales_amount AS DECIMAL(29,4)) AS sales_amount
FROM m
"""

FISCAL_YEAR_ROLE_SALES = r"""
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS x),
d AS (SELECT (year(x) * 10000 + month(x) * 100 + day(x))::INT AS k,
             (year(x) + CASE WHEN month(x) >= 7 THEN 1 ELSE 0 END)::INT AS fy FROM days)
SELECT o.fy AS order_fiscal_year, sh.fy AS ship_fiscal_year, du.fy AS due_fiscal_year,
       CAST(sum(s.SalesAmount) AS DECIMAL(29,4)) AS sales_amount, count(*)::BIGINT AS order_lines
FROM internet_sales s
LEFT JOIN d o ON o.k = s.OrderDateKey LEFT JOIN d sh ON sh.k = s.ShipDateKey LEFT JOIN d du ON du.k = s.DueDateKey
GROUP BY 1, 2, 3
"""

ORDER_LEVEL_ATTRIBUTES = r"""
SELECT SalesOrderNumber AS sales_order_number, count(*)::BIGINT AS order_lines, sum(OrderQuantity)::BIGINT AS order_quantity,
       CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount, max(CustomerKey)::BIGINT AS customer_key,
       max(OrderDate)::DATE AS order_date, count(DISTINCT CarrierTrackingNumber)::BIGINT AS carrier_tracking_numbers,
       max(SalesOrderLineNumber)::INT AS max_line_number
FROM internet_sales GROUP BY 1
"""

SALES_REASON_BY_TERRITORY = r"""
SELECT r.SalesReasonKey AS sales_reason_key, t.SalesTerritoryCountry AS territory_country, count(*)::BIGINT AS reason_rows,
       count(DISTINCT (r.SalesOrderNumber, r.SalesOrderLineNumber))::BIGINT AS order_lines
FROM sales_reasons r
JOIN internet_sales s ON s.SalesOrderNumber = r.SalesOrderNumber AND s.SalesOrderLineNumber = r.SalesOrderLineNumber
LEFT JOIN territories t ON t.SalesTerritoryKey = s.SalesTerritoryKey
GROUP BY 1, 2
"""

SALES_STAR_ROWS = r"""
SELECT s.SalesOrderNumber AS sales_order_number, s.SalesOrderLineNumber AS sales_order_line_number,
       p.EnglishProductName AS product_name, p.ProductCategoryName AS product_category,
       c.FirstName AS first_name, c.LastName AS last_name, c.EmailAddress AS email_address,
       t.SalesTerritoryCountry AS territory_country, t.SalesTerritoryGroup AS territory_group,
       s.OrderDate::DATE AS order_date, s.SalesAmount AS sales_amount
FROM internet_sales s
LEFT JOIN cube_products p ON p.ProductKey = s.ProductKey
LEFT JOIN cube_customers c ON c.CustomerKey = s.CustomerKey
LEFT JOIN territories t ON t.SalesTerritoryKey = s.SalesTerritoryKey
"""
