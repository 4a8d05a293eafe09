-- Distinct raw rows of the dump files for 2023-06 and the three months before it.
SELECT DISTINCT source_file, row_pos,
       CAST(strptime('1-' || substr(source_file, 4, 3) || '-' || substr(source_file, 8, 4), '%d-%b-%Y') AS DATE) AS file_month
FROM sales_detail
WHERE source_file IN ('WS_Jun_2023_Detail.csv', 'WS_May_2023_Detail.csv', 'WS_Apr_2023_Detail.csv', 'WS_Mar_2023_Detail.csv')
