-- requires: clean_sales_detail, clean_sales_abstract
WITH l AS (SELECT storecode, billdate, billnumber, CAST(SUM(amount) AS DECIMAL(28,2)) AS line_amount
           FROM clean_sales_detail WHERE billseries = 'SC' GROUP BY ALL)
SELECT COALESCE(l.storecode, h.storecode) AS storecode, COALESCE(l.billdate, h.billdate) AS billdate,
       COALESCE(l.billnumber, h.billnumber) AS billnumber, l.line_amount, h.amount AS header_amount,
       CASE WHEN h.amount IS NULL THEN 'missing_header' WHEN l.line_amount IS NULL THEN 'missing_lines'
            WHEN l.line_amount <> h.amount THEN 'mismatch' ELSE 'ok' END AS status
FROM l FULL OUTER JOIN clean_sales_abstract h ON h.storecode = l.storecode AND h.billdate = l.billdate AND h.billnumber = l.billnumber
