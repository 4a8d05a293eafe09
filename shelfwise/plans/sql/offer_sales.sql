-- requires: scorecard_lines
SELECT billdate, alternatestorecode, storecode, username,
       CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(qty) AS DECIMAL(18,4)) AS qty,
       CAST(COALESCE(SUM(CASE WHEN offer THEN amount END), 0) AS DECIMAL(18,2)) AS offersale,
       CAST(COALESCE(SUM(CASE WHEN offer OR disc THEN qty END), 0) AS DECIMAL(18,4)) AS offerqty,
       CAST(COALESCE(SUM(CASE WHEN productcode = 3905 THEN amount END), 0) AS DECIMAL(18,2)) AS carrbsale,
       CAST(COALESCE(SUM(CASE WHEN productcode = 3905 THEN rawquantity END), 0) AS BIGINT) AS carrbqty
FROM scorecard_lines GROUP BY ALL
