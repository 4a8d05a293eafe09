-- requires: clean_sales_detail
WITH l AS (
  SELECT alternatestorecode, billdate, billnumber, amount, hour(try_strptime(billtime, '%I:%M%p')) AS h
  FROM clean_sales_detail WHERE billseries IN ('SC', 'SR')
), b AS (
  SELECT unnest(['Before 8', '8-9 hr', '9-10 hr', '10-11 hr', '11-12 hr', '12-13 hr', '13-14 hr', '14-15 hr', '15-16 hr',
                 '16-17 hr', '17-18 hr', '18-19 hr', '19-20 hr', '20-21 hr', '21-22 hr', '22-23 hr', 'After 23']) AS cat
), c AS (
  SELECT alternatestorecode, billdate,
         CASE WHEN h < 8 THEN 'Before 8' WHEN h = 23 THEN 'After 23' ELSE h || '-' || (h + 1) || ' hr' END AS cat,
         COUNT(DISTINCT billnumber) AS n, SUM(amount) AS a
  FROM l WHERE h IS NOT NULL GROUP BY ALL
)
SELECT s.alternatestorecode, d.billdate, b.cat, COALESCE(c.n, 0) AS billnumber, CAST(COALESCE(c.a, 0) AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT alternatestorecode FROM l) s CROSS JOIN (SELECT DISTINCT billdate FROM l) d CROSS JOIN b
LEFT JOIN c ON c.alternatestorecode = s.alternatestorecode AND c.billdate = d.billdate AND c.cat = b.cat
