-- requires: clean_sales_detail
WITH cm AS (
  SELECT DISTINCT customercode, date_trunc('month', billdate)::DATE AS month
  FROM clean_sales_detail WHERE billseries = 'SC' AND customercode IS NOT NULL
), f AS (SELECT customercode, MIN(month) AS cohort_month FROM cm GROUP BY 1)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, cm.month) AS INTEGER) AS month_offset,
       COUNT(*) AS customers,
       (SELECT COUNT(*) FROM f f2 WHERE f2.cohort_month = f.cohort_month) AS cohort_size
FROM cm JOIN f USING (customercode) GROUP BY ALL
