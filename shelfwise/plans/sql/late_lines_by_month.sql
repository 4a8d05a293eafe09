-- requires: clean_sales_detail
-- Clean lines whose bill month is before the month their dump file names.
SELECT source_file, bill_month, file_month, COUNT(*) AS lines,
       COUNT(DISTINCT (storecode, billdate, billnumber)) AS bills, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM (
  SELECT source_file, date_trunc('month', billdate)::DATE AS bill_month,
         CAST(strptime('1-' || regexp_extract(source_file, 'WS_([A-Za-z]{3})_([0-9]{4})_', 1) || '-' ||
                       regexp_extract(source_file, 'WS_([A-Za-z]{3})_([0-9]{4})_', 2), '%d-%b-%Y') AS DATE) AS file_month,
         storecode, billdate, billnumber, amount
  FROM clean_sales_detail
) l WHERE bill_month < file_month
GROUP BY source_file, bill_month, file_month
