WITH s AS (
  SELECT storecode, productcode, SUM(stock) AS stock FROM stock
  WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM stock) GROUP BY ALL
), mm AS (SELECT DISTINCT storecode, productcode, minstock, maxstock FROM allminmax WHERE minstock > 0)
SELECT mm.storecode, mm.productcode, mm.minstock, mm.maxstock, CAST(COALESCE(s.stock, 0) AS BIGINT) AS stock,
       CAST(mm.maxstock - COALESCE(s.stock, 0) AS BIGINT) AS order_qty
FROM mm LEFT JOIN s ON s.storecode = mm.storecode AND s.productcode = mm.productcode
WHERE COALESCE(s.stock, 0) < mm.minstock
