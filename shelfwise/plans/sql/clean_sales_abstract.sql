-- One sale header per bill: the kept row with the smallest row_pos.
SELECT storecode, billdate, billnumber, customercode, newcustomertype, amount FROM (
  SELECT storecode, CAST(try_strptime(billdate, '%d/%m/%Y') AS DATE) AS billdate, billnumber, customercode,
         new_customer_type AS newcustomertype, amount,
         row_number() OVER (PARTITION BY storecode, CAST(try_strptime(billdate, '%d/%m/%Y') AS DATE), billnumber ORDER BY row_pos) AS rn
  FROM sales_abstract
  WHERE alternatestorecode IS NOT NULL AND storecode IS NOT NULL AND storename IS NOT NULL
    AND billseries = 'SC' AND amount > 0
    AND regexp_full_match(billdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(billdate, '%d/%m/%Y') IS NOT NULL
) h WHERE rn = 1
