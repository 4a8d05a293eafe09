-- requires: scorecard_lines
SELECT billdate, alternatestorecode, storecode, username,
       COUNT(DISTINCT CASE WHEN is_new THEN billnumber END) AS newcustbill,
       COUNT(DISTINCT CASE WHEN is_new THEN customercode END) AS newcustcode,
       CAST(COALESCE(SUM(CASE WHEN is_new THEN amount END), 0) AS DECIMAL(18,2)) AS newcustsale,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM scorecard_lines GROUP BY ALL
