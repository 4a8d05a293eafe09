-- Raw alternate store codes with their integer store, exclusion flag and row count.
SELECT alternatestorecode,
       CASE WHEN alternatestorecode = 'HO' THEN 1
            WHEN regexp_full_match(alternatestorecode, '[0-9]+') THEN CAST(alternatestorecode AS BIGINT) END AS store,
       alternatestorecode IN ('MKWS', 'RW', 'Supplier') AS excluded,
       COUNT(*) AS rows
FROM (SELECT alternatestorecode FROM sales_detail UNION ALL SELECT alternatestorecode FROM sales_abstract
      UNION ALL SELECT alternatestorecode FROM stock) c
WHERE alternatestorecode IS NOT NULL
GROUP BY alternatestorecode
