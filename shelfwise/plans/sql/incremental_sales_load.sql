-- requires: clean_sales_detail
SELECT source_file, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM clean_sales_detail GROUP BY source_file
