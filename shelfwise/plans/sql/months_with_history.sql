-- requires: customer_day_totals
WITH m AS (SELECT date_trunc('month', billdate)::DATE AS month, COUNT(*) AS visits FROM customer_day_totals GROUP BY 1)
SELECT month, visits FROM m
WHERE EXISTS (SELECT 1 FROM m p WHERE p.month = m.month - INTERVAL 1 MONTH)
  AND EXISTS (SELECT 1 FROM m p WHERE p.month = m.month - INTERVAL 2 MONTH)
  AND EXISTS (SELECT 1 FROM m p WHERE p.month = m.month - INTERVAL 3 MONTH)
