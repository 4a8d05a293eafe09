-- requires: clean_sales_detail
SELECT date_trunc('month', billdate)::DATE AS month, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM clean_sales_detail GROUP BY 1
