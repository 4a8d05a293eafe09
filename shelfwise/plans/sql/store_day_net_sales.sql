-- requires: clean_sales_detail
SELECT alternatestorecode, billdate,
       CAST(COALESCE(SUM(amount) FILTER (WHERE billseries = 'SC'), 0) AS DECIMAL(28,2)) AS sales,
       CAST(COALESCE(SUM(amount) FILTER (WHERE billseries = 'SR'), 0) AS DECIMAL(28,2)) AS returns,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS net,
       COUNT(DISTINCT (storecode, billnumber)) FILTER (WHERE billseries = 'SC') AS bills,
       COUNT(DISTINCT (storecode, billnumber)) FILTER (WHERE billseries = 'SR') AS return_bills
FROM clean_sales_detail GROUP BY alternatestorecode, billdate
