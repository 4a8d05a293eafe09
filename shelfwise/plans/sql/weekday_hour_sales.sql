-- requires: clean_sales_detail
SELECT alternatestorecode, CAST(isodow(billdate) AS INTEGER) AS weekday, CAST(hour(try_strptime(billtime, '%I:%M%p')) AS INTEGER) AS hour,
       COUNT(DISTINCT (storecode, billdate, billnumber)) AS bills, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM clean_sales_detail
WHERE billseries IN ('SC', 'SR') AND try_strptime(billtime, '%I:%M%p') IS NOT NULL
GROUP BY ALL
