-- requires: clean_sales_detail
WITH s AS (SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, username,
                  CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, COUNT(DISTINCT (storecode, billnumber)) AS bills
           FROM clean_sales_detail WHERE billseries = 'SC' AND username IS NOT NULL GROUP BY ALL)
SELECT s.*, CAST(1 + (SELECT COUNT(*) FROM s o WHERE o.alternatestorecode = s.alternatestorecode AND o.month = s.month
                      AND o.amount > s.amount) AS INTEGER) AS rank
FROM s
