-- requires: raw_dump_lines, clean_sales_detail
-- Rows and amount of each report from the last dump of each month.
WITH files AS (
  SELECT DISTINCT file_name, CAST(strptime(regexp_extract(file_name, 'monthly_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS run_day,
         CAST(regexp_extract(file_name, 'monthly_[0-9]{8}_([0-9]+)_', 1) AS INT) AS delivery
  FROM dump_lines WHERE regexp_full_match(file_name, 'sales(detail|abstract)monthly_[0-9]{8}_[0-9]+_[0-9]+[.]csv')
), months AS (
  SELECT date_trunc('month', run_day - 1)::DATE AS month, max((run_day, delivery)) AS last FROM files GROUP BY ALL
), l AS (
  SELECT m.month, r.* FROM months m JOIN files f ON (f.run_day, f.delivery) = m.last JOIN raw_dump_lines r USING (file_name)
), history AS (
  SELECT DISTINCT date_trunc('month', billdate)::DATE AS month FROM clean_sales_detail
  WHERE billseries = 'SC' AND username IS NOT NULL AND customercode IS NOT NULL
), found AS (
  SELECT 'scorecard' AS report, month, count(DISTINCT (billdate, alternatestorecode, storecode, coalesce(username, '0'))) AS n, sum(amount) AS a
  FROM l WHERE billseries = 'SC' AND amount > 0 AND date_trunc('month', billdate) = month GROUP BY month
  UNION ALL
  SELECT 'returns', month, count(DISTINCT (billdate, alternatestorecode, coalesce(username, '0'))), sum(amount) FROM l WHERE billseries = 'SR' GROUP BY month
  UNION ALL
  SELECT 'hourly', month, count(DISTINCT alternatestorecode) * count(DISTINCT billdate) * 17, sum(amount) FILTER (try_strptime(billtime, '%I:%M%p') IS NOT NULL)
  FROM l GROUP BY month
  UNION ALL
  SELECT 'repeat', month, count(DISTINCT (billdate, alternatestorecode, username)), sum(amount)
  FROM l WHERE billseries = 'SC' AND username IS NOT NULL AND customercode IS NOT NULL AND date_trunc('month', billdate) = l.month
    AND (SELECT count(*) FROM history h WHERE h.month < l.month AND h.month >= l.month - INTERVAL 3 MONTH) = 3
  GROUP BY month
)
SELECT r.report, CAST(year(m.month) AS INT) AS year, CAST(month(m.month) AS INT) AS month, m.last[1] AS run_day, m.last[2] AS delivery,
       coalesce(n, 0) AS rows, CAST(coalesce(a, 0) AS DECIMAL(28,2)) AS amount
FROM months m CROSS JOIN (SELECT unnest(['scorecard', 'returns', 'hourly', 'repeat']) AS report) r LEFT JOIN found f ON f.report = r.report AND f.month = m.month
