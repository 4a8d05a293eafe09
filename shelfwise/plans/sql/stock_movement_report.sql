-- requires: clean_sales_detail, stock_valuation
WITH day AS (SELECT MAX(snapshot_date) AS s FROM stock),
sold AS (
  SELECT storecode, productcode, quantity, billdate, datediff('month', billdate, s) AS age
  FROM clean_sales_detail, day
  WHERE billseries = 'SC' AND quantity > 0 AND billdate <= s AND alternatestorecode <> 1
), months AS (
  SELECT storecode, productcode, MAX(billdate) AS last_sale,
         CAST(SUM(quantity) FILTER (age = 3) AS BIGINT) AS qty_m1, CAST(SUM(quantity) FILTER (age = 2) AS BIGINT) AS qty_m2,
         CAST(SUM(quantity) FILTER (age = 1) AS BIGINT) AS qty_m3, CAST(SUM(quantity) FILTER (age = 0) AS BIGINT) AS qty_m4,
         CAST(COUNT(DISTINCT age) FILTER (age <= 3) AS INTEGER) AS freq, SUM(quantity) FILTER (age <= 3) AS total
  FROM sold GROUP BY ALL
), held AS (
  SELECT storecode, productcode, SUM(stock) AS stock, SUM(value) AS value
  FROM stock_valuation WHERE alternatestorecode <> 1 GROUP BY ALL
)
SELECT storecode, productcode, qty_m1, qty_m2, qty_m3, qty_m4, COALESCE(freq, 0) AS l4m_freq,
       CASE WHEN freq > 0 THEN round_even(CAST(total AS DOUBLE) / freq, 2) END AS avg_qty,
       CASE WHEN freq > 0 THEN 'Moving' ELSE 'Non-Moving' END AS nm_category, last_sale,
       CAST(COALESCE(stock, 0) AS BIGINT) AS stock, CAST(COALESCE(value, 0) AS DECIMAL(38,2)) AS value,
       CASE WHEN listed THEN 'MinMax' ELSE 'Non-MinMax' END AS mm_category,
       CASE WHEN COALESCE(stock, 0) > 2 * mm.maxstock THEN CAST(COALESCE(stock, 0) - 2 * mm.maxstock AS BIGINT) END AS excess
FROM months FULL JOIN held USING (storecode, productcode)
LEFT JOIN (SELECT DISTINCT storecode, productcode, maxstock, true AS listed FROM allminmax) mm USING (storecode, productcode)
WHERE freq > 0 OR stock > 0
