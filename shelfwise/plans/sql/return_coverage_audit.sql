-- requires: clean_sales_detail
-- Returned units per customer, product and day, each day looking back over all earlier lines.
WITH r AS (
  SELECT storecode, customercode, productcode, billdate, -SUM(quantity) AS returned, SUM(amount) AS amount
  FROM clean_sales_detail WHERE billseries = 'SR' AND quantity < 0 AND customercode IS NOT NULL GROUP BY ALL
), s AS (
  SELECT r.storecode, r.customercode, r.productcode, r.billdate, SUM(c.quantity) AS bought,
         MAX(CASE WHEN c.quantity > 0 THEN c.billdate END) AS last_bought
  FROM r JOIN clean_sales_detail c ON c.billseries = 'SC' AND c.storecode = r.storecode AND c.customercode = r.customercode
   AND c.productcode = r.productcode AND c.billdate <= r.billdate
  GROUP BY ALL
), t AS (
  SELECT r.*, (SELECT SUM(e.returned) FROM r e WHERE e.storecode = r.storecode AND e.customercode = r.customercode
               AND e.productcode = r.productcode AND e.billdate <= r.billdate) AS returned_to_date
  FROM r
)
SELECT t.storecode, t.customercode, t.productcode, t.billdate, t.returned, t.amount, COALESCE(s.bought, 0) AS bought_to_date,
       t.returned_to_date, s.last_bought,
       CASE WHEN s.last_bought IS NULL THEN 'no_purchase' WHEN t.returned_to_date > COALESCE(s.bought, 0) THEN 'exceeds' ELSE 'covered' END AS status
FROM t LEFT JOIN s USING (storecode, customercode, productcode, billdate)
