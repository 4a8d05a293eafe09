-- requires: clean_sales_detail
SELECT customercode, MAX(billdate) AS last_bill, CAST(DATE '2023-12-31' - MAX(billdate) AS INTEGER) AS recency_days,
       COUNT(DISTINCT (storecode, billdate, billnumber)) AS frequency, CAST(SUM(amount) AS DECIMAL(28,2)) AS monetary,
       COUNT(DISTINCT alternatestorecode) AS stores
FROM clean_sales_detail
WHERE billseries = 'SC' AND customercode IS NOT NULL AND billdate <= DATE '2023-12-31'
GROUP BY customercode
