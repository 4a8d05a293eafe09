WITH s AS (SELECT *, CAST(try_strptime(expirydate, '%d/%m/%Y') AS DATE) AS expiry FROM stock
           WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM stock) AND stock > 0
             AND regexp_full_match(expirydate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))
SELECT storecode, productcode, batchdescription, expiry, CAST(expiry - snapshot_date AS INTEGER) AS days_left, stock,
       CAST(itemcost * stock AS DECIMAL(38,2)) AS value
FROM s WHERE expiry IS NOT NULL AND expiry <= snapshot_date + INTERVAL 90 DAY
