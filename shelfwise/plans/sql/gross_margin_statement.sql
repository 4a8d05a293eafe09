-- requires: clean_sales_detail, product_attributes
-- Margin at four levels, each summed on its own from the clean lines.
WITH l AS (
  SELECT CAST(date_trunc('month', c.billdate) AS DATE) AS month, c.alternatestorecode, COALESCE(p.mislabel, '0') AS category,
         COALESCE(c.basevalue, 0) AS basevalue, COALESCE(c.costofsale, 0) AS costofsale,
         CASE WHEN c.billseries = 'SC' THEN concat_ws('|', c.storecode, c.billdate, c.billnumber) END AS bill
  FROM clean_sales_detail c LEFT JOIN product_attributes p ON p.productcode = c.productcode
), s AS (
  SELECT 'category' AS level, month, alternatestorecode, category, SUM(basevalue) AS b, SUM(costofsale) AS c, COUNT(DISTINCT bill) AS bills FROM l GROUP BY ALL
  UNION ALL
  SELECT 'store', month, alternatestorecode, NULL, SUM(basevalue), SUM(costofsale), COUNT(DISTINCT bill) FROM l GROUP BY ALL
  UNION ALL
  SELECT 'month', month, NULL, NULL, SUM(basevalue), SUM(costofsale), COUNT(DISTINCT bill) FROM l GROUP BY ALL
  UNION ALL
  SELECT 'total', NULL, NULL, NULL, SUM(basevalue), SUM(costofsale), COUNT(DISTINCT bill) FROM l
)
SELECT level, month, alternatestorecode, category, b AS basevalue, c AS costofsale, b - c AS margin,
       CASE WHEN b <> 0 THEN CAST(b - c AS DOUBLE) / CAST(b AS DOUBLE) END AS margin_share, bills
FROM s
