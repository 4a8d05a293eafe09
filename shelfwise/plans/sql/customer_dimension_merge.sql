-- requires: clean_sales_detail
WITH l AS (SELECT * FROM clean_sales_detail WHERE billseries = 'SC' AND customercode IS NOT NULL),
s AS (
  SELECT customercode, alternatestorecode, COUNT(DISTINCT (storecode, billdate, billnumber)) AS n,
         row_number() OVER (PARTITION BY customercode ORDER BY COUNT(DISTINCT (storecode, billdate, billnumber)) DESC, alternatestorecode) AS rk
  FROM l GROUP BY customercode, alternatestorecode
)
SELECT customercode, MIN(billdate) AS first_bill, MAX(billdate) AS last_bill,
       (SELECT alternatestorecode FROM s WHERE s.customercode = l.customercode AND rk = 1) AS home_store,
       COUNT(DISTINCT (storecode, billdate, billnumber)) AS bills, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM l GROUP BY customercode
