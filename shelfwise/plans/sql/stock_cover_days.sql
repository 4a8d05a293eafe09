-- requires: clean_sales_detail
WITH snap AS (SELECT MAX(snapshot_date) AS s FROM stock),
st AS (SELECT storecode, productcode, CAST(SUM(stock) AS BIGINT) AS stock FROM stock WHERE snapshot_date = (SELECT s FROM snap) GROUP BY ALL),
d AS (SELECT storecode, productcode, SUM(quantity) AS q FROM clean_sales_detail
      WHERE billseries = 'SC' AND billdate BETWEEN (SELECT s FROM snap) - INTERVAL 89 DAY AND (SELECT s FROM snap) GROUP BY ALL)
SELECT st.storecode, st.productcode, st.stock, COALESCE(d.q, 0) / 90.0 AS daily_qty,
       CASE WHEN COALESCE(d.q, 0) <> 0 THEN st.stock / (d.q / 90.0) END AS cover_days
FROM st LEFT JOIN d ON d.storecode = st.storecode AND d.productcode = st.productcode
