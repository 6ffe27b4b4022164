"""Reference SQL (DuckDB) for the jobs in ``cube_requests``."""

STANDING_CUBE_REQUESTS = """
WITH s AS (
  SELECT i.*, c.Gender, p.ProductCategoryName, p.Color, t.SalesTerritoryGroup, m.EnglishPromotionName, u.CurrencyName
  FROM internet_sales i
  LEFT JOIN cube_customers c USING (CustomerKey)
  LEFT JOIN cube_products p USING (ProductKey)
  LEFT JOIN territories t ON t.SalesTerritoryKey = i.SalesTerritoryKey
  LEFT JOIN promotions m USING (PromotionKey)
  LEFT JOIN currencies u USING (CurrencyKey)
)
SELECT 1::INT AS request, Gender AS member_1, CurrencyName AS member_2, 'TaxAmt' AS measure, sum(TaxAmt)::DECIMAL(29,4) AS value FROM s GROUP BY ALL
UNION ALL SELECT 1, Gender, CurrencyName, 'Freight', sum(Freight)::DECIMAL(29,4) FROM s GROUP BY ALL
UNION ALL SELECT 2, EnglishPromotionName, ProductCategoryName, 'SalesAmount', sum(SalesAmount)::DECIMAL(29,4) FROM s
  WHERE SalesTerritoryGroup IN ('North Realm', 'Old Continent') GROUP BY ALL
UNION ALL SELECT 2, EnglishPromotionName, ProductCategoryName, 'Lines', count(*)::DECIMAL(29,4) FROM s
  WHERE SalesTerritoryGroup IN ('North Realm', 'Old Continent') GROUP BY ALL
UNION ALL SELECT 3, year(OrderDate)::VARCHAR, Color, 'OrderQuantity', sum(OrderQuantity)::DECIMAL(29,4) FROM s WHERE Gender = 'F' GROUP BY ALL
UNION ALL SELECT 3, year(OrderDate)::VARCHAR, Color, 'SalesAmount', sum(SalesAmount)::DECIMAL(29,4) FROM s WHERE Gender = 'F' GROUP BY ALL
"""

PROMOTION_YEAR_SALES = """
SELECT i.PromotionKey AS promotion_key, p.EnglishPromotionName AS promotion_name, year(i.OrderDate)::INT AS calendar_year,
  sum(i.SalesAmount)::DECIMAL(29,4) AS sales_amount, sum(i.DiscountAmount) AS discount_amount, count(*) AS order_lines
FROM internet_sales i LEFT JOIN promotions p USING (PromotionKey) GROUP BY ALL
"""

PRODUCT_PAIR_LIFT = """
WITH held AS (SELECT DISTINCT SalesOrderNumber AS o, ProductKey AS k FROM internet_sales),
n AS (SELECT k, count(*) AS orders FROM held GROUP BY k)
SELECT a.k AS product_key_a, b.k AS product_key_b, pa.EnglishProductName AS product_a, pb.EnglishProductName AS product_b,
  na.orders AS orders_a, nb.orders AS orders_b, count(*) AS orders_both,
  count(*) * (SELECT count(DISTINCT o) FROM held) / (na.orders::DOUBLE * nb.orders) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.k < b.k
JOIN n na ON na.k = a.k JOIN n nb ON nb.k = b.k
LEFT JOIN cube_products pa ON pa.ProductKey = a.k LEFT JOIN cube_products pb ON pb.ProductKey = b.k
GROUP BY a.k, b.k, pa.EnglishProductName, pb.EnglishProductName, na.orders, nb.orders
"""

COHORT_RETENTION = """
WITH m AS (SELECT CustomerKey, date_trunc('month', OrderDate)::DATE AS mo, sum(SalesAmount) AS amount FROM internet_sales GROUP BY ALL),
c AS (SELECT CustomerKey, min(mo) AS cohort FROM m GROUP BY ALL),
z AS (SELECT cohort, count(*) AS n FROM c GROUP BY ALL)
SELECT c.cohort AS cohort_month, datediff('month', c.cohort, m.mo)::INT AS months_since, z.n AS cohort_customers,
  count(DISTINCT m.CustomerKey) AS active_customers, sum(m.amount)::DECIMAL(29,4) AS sales_amount
FROM m JOIN c USING (CustomerKey) JOIN z ON z.cohort = c.cohort GROUP BY c.cohort, m.mo, z.n
"""

