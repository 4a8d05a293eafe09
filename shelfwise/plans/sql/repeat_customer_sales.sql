-- requires: customer_day_totals, months_with_history
WITH v AS (
  SELECT *, date_trunc('month', billdate)::DATE AS month FROM customer_day_totals
), flagged AS (
  SELECT v.*, EXISTS (
    SELECT 1 FROM v p WHERE p.alternatestorecode = v.alternatestorecode AND p.customercode = v.customercode
      AND p.month >= v.month - INTERVAL 3 MONTH AND p.month < v.month) AS rep
  FROM v WHERE v.month IN (SELECT month FROM months_with_history)
)
SELECT month, billdate, alternatestorecode, username,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
       CAST(COALESCE(SUM(CASE WHEN rep THEN amount END), 0) AS DECIMAL(18,2)) AS repeatsale,
       COUNT(CASE WHEN rep THEN 1 END) AS repeatbills,
       CAST(COALESCE(SUM(CASE WHEN rep THEN generic END), 0) AS DECIMAL(18,2)) AS repeatgenericsale
FROM flagged GROUP BY ALL
