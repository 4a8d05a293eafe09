-- requires: scorecard_lines
WITH x AS (
  SELECT l.* REPLACE (customercode IS NOT NULL AND COALESCE(cohort, false) AS cohort),
         concat_ws('|', storecode, billdate, billnumber) AS bill,
         SUM(amount) OVER (PARTITION BY alternatestorecode, username, storecode, billdate, billnumber) AS v,
         EXISTS (SELECT 1 FROM allminmax m WHERE m.storecode = l.storecode AND m.productcode = l.productcode AND m.minstock > 0) AS listed
  FROM scorecard_lines l
)
SELECT alternatestorecode, username,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, COUNT(DISTINCT bill) AS billnumber, CAST(SUM(quantity) AS BIGINT) AS quantity,
       COUNT(DISTINCT CASE WHEN is_new THEN bill END) AS newcustbill,
       CAST(COALESCE(SUM(CASE WHEN is_new THEN amount END), 0) AS DECIMAL(28,2)) AS newcustsale,
       CAST(COALESCE(SUM(CASE WHEN offer THEN amount END), 0) AS DECIMAL(28,2)) AS offersale,
       CAST(COALESCE(SUM(CASE WHEN offer OR disc THEN qty END), 0) AS DECIMAL(28,4)) AS offerqty,
       CAST(COALESCE(SUM(CASE WHEN brandedotc THEN amount END), 0) AS DECIMAL(28,2)) AS brandedotcsale,
       CAST(COALESCE(SUM(CASE WHEN brandedotc THEN qty END), 0) AS DECIMAL(28,4)) AS brandedotcqty,
       CAST(COALESCE(SUM(CASE WHEN brndmed THEN amount END), 0) AS DECIMAL(28,2)) AS brndmedsale,
       CAST(COALESCE(SUM(CASE WHEN brndmed THEN qty END), 0) AS DECIMAL(28,4)) AS brndmedqty,
       CAST(COALESCE(SUM(CASE WHEN gen THEN amount END), 0) AS DECIMAL(28,2)) AS gensale,
       CAST(COALESCE(SUM(CASE WHEN gen THEN qty END), 0) AS DECIMAL(28,4)) AS genqty,
       CAST(COALESCE(SUM(CASE WHEN genotc THEN amount END), 0) AS DECIMAL(28,2)) AS genotcsale,
       CAST(COALESCE(SUM(CASE WHEN genotc THEN qty END), 0) AS DECIMAL(28,4)) AS genotcqty,
       CAST(COALESCE(SUM(CASE WHEN genmed THEN amount END), 0) AS DECIMAL(28,2)) AS genmedsale,
       CAST(COALESCE(SUM(CASE WHEN genmed THEN qty END), 0) AS DECIMAL(28,4)) AS genmedqty,
       CAST(COALESCE(SUM(CASE WHEN otc THEN amount END), 0) AS DECIMAL(28,2)) AS otcsale,
       CAST(COALESCE(SUM(CASE WHEN otc THEN qty END), 0) AS DECIMAL(28,4)) AS otcqty,
       CAST(COALESCE(SUM(CASE WHEN productcode = 3905 THEN amount END), 0) AS DECIMAL(28,2)) AS carrbsale,
       CAST(COALESCE(SUM(CASE WHEN productcode = 3905 THEN rawquantity END), 0) AS BIGINT) AS carrbqty,
       COUNT(DISTINCT CASE WHEN is_new AND gen THEN customercode END) AS newcustgnrccat,
       CAST(COALESCE(SUM(CASE WHEN is_new AND customercode IS NOT NULL AND gen THEN amount END), 0) AS DECIMAL(28,2)) AS newcustgenericsale,
       COUNT(DISTINCT CASE WHEN is_new AND cohort THEN customercode END) AS newchroniccust,
       CAST(COALESCE(SUM(CASE WHEN is_new AND cohort THEN amount END), 0) AS DECIMAL(28,2)) AS newchroniccustsale,
       COUNT(DISTINCT CASE WHEN is_new AND NOT cohort AND therapy = 'Acute' THEN customercode END) AS newacutecust,
       CAST(COALESCE(SUM(CASE WHEN is_new AND NOT cohort AND customercode IS NOT NULL AND therapy = 'Acute' THEN amount END), 0) AS DECIMAL(28,2)) AS newacutecustsale,
       COUNT(DISTINCT CASE WHEN is_new AND cohort AND gen THEN customercode END) AS newchronicgenrccust,
       CAST(COALESCE(SUM(CASE WHEN is_new AND cohort AND gen THEN amount END), 0) AS DECIMAL(28,2)) AS newchronicgenrccustsale,
       CAST(COALESCE(SUM(CASE WHEN NOT listed THEN amount END), 0) AS DECIMAL(28,2)) AS nonminmaxsale,
       CAST(COALESCE(SUM(CASE WHEN mv THEN amount END), 0) AS DECIMAL(28,2)) AS mvsale,
       CAST(COALESCE(SUM(CASE WHEN mv THEN qty END), 0) AS DECIMAL(28,4)) AS mvqty,
       COUNT(DISTINCT CASE WHEN v < 150 THEN bill END) AS less150bill,
       COUNT(DISTINCT CASE WHEN v > 150 AND v <= 300 THEN bill END) AS less300bill,
       COUNT(DISTINCT CASE WHEN v > 300 AND v < 500 THEN bill END) AS less500bill,
       COUNT(DISTINCT CASE WHEN v > 500 THEN bill END) AS gret500bill
FROM x GROUP BY ALL
