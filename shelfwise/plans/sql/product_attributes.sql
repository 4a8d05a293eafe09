-- One row per listed product: first mislabel and therapy by row_pos, multivitamin membership.
WITH codes AS (
  SELECT productcode FROM mismapping UNION SELECT productcode FROM chroniclist UNION SELECT productcode FROM multivitamin
),
mis AS (SELECT productcode, arg_min(mislabel, row_pos) AS mislabel FROM mismapping GROUP BY productcode),
chr AS (SELECT productcode, arg_min(acutechronic, row_pos) AS acutechronic FROM chroniclist GROUP BY productcode)
SELECT c.productcode, mis.mislabel, COALESCE(chr.acutechronic, 'Acute') AS acutechronic,
       EXISTS (SELECT 1 FROM multivitamin m WHERE m.productcode = c.productcode) AS multivitamin
FROM codes c LEFT JOIN mis USING (productcode) LEFT JOIN chr USING (productcode)
WHERE c.productcode IS NOT NULL
