-- requires: scorecard_lines
SELECT billdate, alternatestorecode, storecode, username, billnumber, productcode, productname, department,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, CAST(SUM(basevalue) AS DECIMAL(18,2)) AS basevalue,
       CAST(SUM(costofsale) AS DECIMAL(18,2)) AS costofsale, COUNT(*) AS lines
FROM scorecard_lines GROUP BY ALL
