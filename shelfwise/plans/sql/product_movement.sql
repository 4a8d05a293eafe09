-- requires: clean_sales_detail
WITH l AS (
  SELECT alternatestorecode, productcode, date_trunc('month', billdate)::DATE AS m, quantity
  FROM clean_sales_detail
  WHERE billseries = 'SC' AND quantity > 0 AND billdate >= DATE '2023-09-01' AND billdate < DATE '2024-01-01'
    AND alternatestorecode <> 1
), p AS (
  SELECT alternatestorecode, productcode,
         CAST(SUM(CASE WHEN m = DATE '2023-09-01' THEN quantity END) AS BIGINT) AS qty_m1,
         CAST(SUM(CASE WHEN m = DATE '2023-10-01' THEN quantity END) AS BIGINT) AS qty_m2,
         CAST(SUM(CASE WHEN m = DATE '2023-11-01' THEN quantity END) AS BIGINT) AS qty_m3,
         CAST(SUM(CASE WHEN m = DATE '2023-12-01' THEN quantity END) AS BIGINT) AS qty_m4
  FROM l GROUP BY ALL
)
SELECT alternatestorecode, productcode, qty_m1, qty_m2, qty_m3, qty_m4, CAST(f AS INTEGER) AS l4m_freq,
       CASE WHEN f > 0 THEN round_even(tot / f, 2) END AS avg_qty,
       CASE WHEN f = 0 THEN 'Non-Moving' ELSE 'Moving' END AS nm_category
FROM (SELECT *,
        (CASE WHEN qty_m1 > 0 THEN 1 ELSE 0 END) + (CASE WHEN qty_m2 > 0 THEN 1 ELSE 0 END)
        + (CASE WHEN qty_m3 > 0 THEN 1 ELSE 0 END) + (CASE WHEN qty_m4 > 0 THEN 1 ELSE 0 END) AS f,
        CAST(COALESCE(CASE WHEN qty_m1 > 0 THEN qty_m1 END, 0) + COALESCE(CASE WHEN qty_m2 > 0 THEN qty_m2 END, 0)
        + COALESCE(CASE WHEN qty_m3 > 0 THEN qty_m3 END, 0) + COALESCE(CASE WHEN qty_m4 > 0 THEN qty_m4 END, 0) AS DOUBLE) AS tot
      FROM p) p
