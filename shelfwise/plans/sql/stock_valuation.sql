SELECT storecode, CASE WHEN alternatestorecode = 'HO' THEN 1 ELSE CAST(alternatestorecode AS BIGINT) END AS alternatestorecode,
       productcode, CAST(SUM(stock) AS BIGINT) AS stock, CAST(SUM(itemcost * stock) AS DECIMAL(38,2)) AS value
FROM stock
WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM stock)
  AND alternatestorecode NOT IN ('MKWS', 'RW', 'Supplier')
  AND (alternatestorecode = 'HO' OR regexp_full_match(alternatestorecode, '[0-9]+'))
GROUP BY ALL
