SELECT storecode, productcode, batchdescription, snapshot_date, stock, itemcost,
       snapshot_date < (SELECT MAX(snapshot_date) FROM stock) AS removed
FROM (SELECT DISTINCT *, row_number() OVER (PARTITION BY storecode, productcode, batchdescription ORDER BY snapshot_date DESC) AS rn
      FROM stock) s
WHERE rn = 1
