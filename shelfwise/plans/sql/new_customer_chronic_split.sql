-- requires: scorecard_lines
SELECT billdate, alternatestorecode, storecode, username,
       COUNT(DISTINCT CASE WHEN is_new AND cohort THEN customercode END) AS newchroniccust,
       CAST(COALESCE(SUM(CASE WHEN is_new AND cohort THEN amount END), 0) AS DECIMAL(18,2)) AS newchroniccustsale,
       COUNT(DISTINCT CASE WHEN is_new AND NOT COALESCE(cohort, false) AND customercode IS NOT NULL AND therapy = 'Acute' THEN customercode END) AS newacutecust,
       CAST(COALESCE(SUM(CASE WHEN is_new AND NOT COALESCE(cohort, false) AND customercode IS NOT NULL AND therapy = 'Acute' THEN amount END), 0) AS DECIMAL(18,2)) AS newacutecustsale,
       COUNT(DISTINCT CASE WHEN is_new AND cohort AND gen THEN customercode END) AS newchronicgenrccust,
       CAST(COALESCE(SUM(CASE WHEN is_new AND cohort AND gen THEN amount END), 0) AS DECIMAL(18,2)) AS newchronicgenrccustsale
FROM scorecard_lines GROUP BY ALL
