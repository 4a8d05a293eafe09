-- requires: clean_sales_detail
SELECT alternatestorecode, productcode, DATE '2024-01-01' AS forecast_month,
       CAST(COUNT(DISTINCT date_trunc('month', billdate)) AS INTEGER) AS months_sold,
       round_even(SUM(quantity) / 3.0, 2) AS forecast_qty
FROM clean_sales_detail
WHERE billseries = 'SC' AND quantity > 0 AND billdate >= DATE '2023-10-01' AND billdate < DATE '2024-01-01'
GROUP BY alternatestorecode, productcode
