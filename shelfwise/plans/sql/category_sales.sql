-- requires: scorecard_lines
SELECT billdate, alternatestorecode, storecode, username,
       CAST(COALESCE(SUM(CASE WHEN gen THEN amount END), 0) AS DECIMAL(18,2)) AS gensale,
       CAST(COALESCE(SUM(CASE WHEN gen THEN qty END), 0) AS DECIMAL(18,4)) AS genqty,
       CAST(COALESCE(SUM(CASE WHEN brandedotc THEN amount END), 0) AS DECIMAL(18,2)) AS brandedotcsale,
       CAST(COALESCE(SUM(CASE WHEN brandedotc THEN qty END), 0) AS DECIMAL(18,4)) AS brandedotcqty,
       CAST(COALESCE(SUM(CASE WHEN genotc THEN amount END), 0) AS DECIMAL(18,2)) AS genotcsale,
       CAST(COALESCE(SUM(CASE WHEN genotc THEN qty END), 0) AS DECIMAL(18,4)) AS genotcqty,
       CAST(COALESCE(SUM(CASE WHEN genmed THEN amount END), 0) AS DECIMAL(18,2)) AS genmedsale,
       CAST(COALESCE(SUM(CASE WHEN genmed THEN qty END), 0) AS DECIMAL(18,4)) AS genmedqty,
       CAST(COALESCE(SUM(CASE WHEN brndmed THEN amount END), 0) AS DECIMAL(18,2)) AS brndmedsale,
       CAST(COALESCE(SUM(CASE WHEN brndmed THEN qty END), 0) AS DECIMAL(18,4)) AS brndmedqty,
       CAST(COALESCE(SUM(CASE WHEN otc THEN amount END), 0) AS DECIMAL(18,2)) AS otcsale,
       CAST(COALESCE(SUM(CASE WHEN otc THEN qty END), 0) AS DECIMAL(18,4)) AS otcqty
FROM scorecard_lines GROUP BY ALL
