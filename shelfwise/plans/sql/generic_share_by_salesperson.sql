-- requires: clean_sales_detail, product_attributes
SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, COALESCE(username, '0') AS username,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE contains(p.mislabel, 'Generic') OR contains(p.mislabel, 'Private')), 0) AS DECIMAL(28,2)) AS generic,
       CAST(COALESCE(SUM(amount) FILTER (WHERE contains(p.mislabel, 'Generic') OR contains(p.mislabel, 'Private')), 0) AS DOUBLE)
         / CAST(SUM(amount) AS DOUBLE) AS share
FROM clean_sales_detail c LEFT JOIN product_attributes p USING (productcode)
WHERE billseries = 'SC' AND amount > 0 GROUP BY ALL
