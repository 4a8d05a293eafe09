-- requires: scorecard_lines
WITH bills AS (
  SELECT billdate, alternatestorecode, storecode, username, billnumber, SUM(amount) AS v
  FROM scorecard_lines GROUP BY ALL
)
SELECT billdate, alternatestorecode, username,
       COUNT(DISTINCT CASE WHEN v < 150 THEN billnumber END) AS less150bill,
       COUNT(DISTINCT CASE WHEN v > 150 AND v <= 300 THEN billnumber END) AS less300bill,
       COUNT(DISTINCT CASE WHEN v > 300 AND v < 500 THEN billnumber END) AS less500bill,
       COUNT(DISTINCT CASE WHEN v > 500 THEN billnumber END) AS gret500bill
FROM bills GROUP BY ALL
