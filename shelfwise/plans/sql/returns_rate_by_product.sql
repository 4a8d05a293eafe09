-- requires: clean_sales_detail
SELECT productcode, month, sold, returned, CASE WHEN sold <> 0 THEN CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS rate
FROM (SELECT productcode, date_trunc('month', billdate)::DATE AS month,
             CAST(COALESCE(SUM(amount) FILTER (WHERE billseries = 'SC'), 0) AS DECIMAL(28,2)) AS sold,
             CAST(-COALESCE(SUM(amount) FILTER (WHERE billseries = 'SR'), 0) AS DECIMAL(28,2)) AS returned
      FROM clean_sales_detail GROUP BY ALL) s
