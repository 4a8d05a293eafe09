-- requires: clean_sales_detail
WITH d AS (SELECT alternatestorecode, billdate, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
           FROM clean_sales_detail WHERE billseries = 'SC' GROUP BY ALL)
SELECT d.alternatestorecode, d.billdate, d.amount,
       (SELECT CAST(SUM(o.amount) AS DECIMAL(28,2)) FROM d o WHERE o.alternatestorecode = d.alternatestorecode
          AND o.billdate BETWEEN d.billdate - INTERVAL 6 DAY AND d.billdate) AS amount_7d
FROM d
