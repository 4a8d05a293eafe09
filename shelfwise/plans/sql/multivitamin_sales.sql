-- requires: scorecard_lines
SELECT billdate, alternatestorecode, username,
       CAST(COALESCE(SUM(CASE WHEN mv THEN amount END), 0) AS DECIMAL(18,2)) AS mvsale,
       CAST(COALESCE(SUM(CASE WHEN mv THEN qty END), 0) AS DECIMAL(18,4)) AS mvqty
FROM scorecard_lines GROUP BY ALL
