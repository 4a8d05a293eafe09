-- requires: scorecard_lines
SELECT billdate, alternatestorecode, username,
       CAST(COALESCE(SUM(CASE WHEN NOT listed THEN amount END), 0) AS DECIMAL(18,2)) AS nonminmaxsale,
       CAST(COALESCE(SUM(CASE WHEN listed THEN amount END), 0) AS DECIMAL(18,2)) AS minmaxsale
FROM (SELECT l.*, EXISTS (SELECT 1 FROM allminmax m WHERE m.storecode = l.storecode AND m.productcode = l.productcode AND m.minstock > 0) AS listed
      FROM scorecard_lines l) x
GROUP BY ALL
