-- requires: clean_sales_detail
WITH s AS (SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, productcode,
                  CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, CAST(SUM(quantity) AS BIGINT) AS quantity
           FROM clean_sales_detail WHERE billseries = 'SC' GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY alternatestorecode, month ORDER BY amount DESC) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 10
