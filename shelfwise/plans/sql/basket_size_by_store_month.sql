-- requires: clean_sales_detail
SELECT alternatestorecode, date_trunc('month', billdate)::DATE AS month, COUNT(DISTINCT (storecode, billdate, billnumber)) AS bills,
       COUNT(*) AS lines, COUNT(*) / COUNT(DISTINCT (storecode, billdate, billnumber)) AS lines_per_bill,
       CAST(SUM(amount) AS DOUBLE) / COUNT(DISTINCT (storecode, billdate, billnumber)) AS avg_bill
FROM clean_sales_detail WHERE billseries = 'SC' GROUP BY ALL
