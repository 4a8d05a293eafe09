-- requires: clean_sales_detail
WITH snap AS (SELECT MAX(snapshot_date) AS s FROM stock),
h AS (SELECT storecode, productcode, CAST(SUM(stock) AS BIGINT) AS stock, CAST(SUM(itemcost * stock) AS DECIMAL(38,2)) AS value
      FROM stock WHERE snapshot_date = (SELECT s FROM snap) AND stock > 0 GROUP BY ALL)
SELECT * FROM h WHERE NOT EXISTS (
  SELECT 1 FROM clean_sales_detail c WHERE c.storecode = h.storecode AND c.productcode = h.productcode
    AND c.billseries = 'SC' AND c.quantity > 0
    AND c.billdate >= date_trunc('month', (SELECT s FROM snap)) - INTERVAL 3 MONTH
    AND c.billdate <= last_day((SELECT s FROM snap)))
