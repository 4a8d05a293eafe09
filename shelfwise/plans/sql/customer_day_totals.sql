-- requires: clean_sales_detail, product_attributes
SELECT billdate, alternatestorecode, username, customercode,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
       CAST(SUM(CASE WHEN p.mislabel IN ('Generic Medicine', 'Private Labels') THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS generic,
       COUNT(DISTINCT billnumber) AS bills
FROM clean_sales_detail c LEFT JOIN product_attributes p USING (productcode)
WHERE billseries = 'SC' AND username IS NOT NULL AND customercode IS NOT NULL
GROUP BY billdate, alternatestorecode, username, customercode
