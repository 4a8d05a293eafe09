-- requires: clean_sales_detail
SELECT billdate, alternatestorecode, COALESCE(username, '0') AS salesmanname, COUNT(DISTINCT billnumber) AS billnumber,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM clean_sales_detail WHERE billseries = 'SR' GROUP BY ALL
