-- requires: clean_sales_detail
WITH m AS (SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, CAST(SUM(amount) AS DECIMAL(28,2)) AS net
           FROM clean_sales_detail GROUP BY ALL)
SELECT m.alternatestorecode, m.month, m.net, p.net AS prev_net,
       CASE WHEN p.net <> 0 THEN CAST(m.net - p.net AS DOUBLE) / CAST(p.net AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.alternatestorecode = m.alternatestorecode AND p.month = m.month - INTERVAL 1 MONTH
