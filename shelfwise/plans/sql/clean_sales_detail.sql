-- Clean bill lines: distinct dump rows passing the store, series and date rules.
SELECT source_file, row_pos,
       CASE WHEN alternatestorecode = 'HO' THEN 1 ELSE CAST(alternatestorecode AS BIGINT) END AS alternatestorecode,
       storecode,
       CAST(strptime(billdate, '%d/%m/%Y') AS DATE) AS billdate,
       billtime, billseries, billnumber, customercode, customername, salesmanname AS username,
       productcode, productname, department, promotionname, quantity, amount, tax, costofsale, basevalue
FROM (SELECT DISTINCT * FROM sales_detail) d
WHERE alternatestorecode IS NOT NULL AND storecode IS NOT NULL
  AND alternatestorecode <> 'MKWS'
  AND (alternatestorecode = 'HO' OR regexp_full_match(alternatestorecode, '[0-9]+'))
  AND billseries IN ('SC', 'SR')
  AND regexp_full_match(billdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(billdate, '%d/%m/%Y') IS NOT NULL
