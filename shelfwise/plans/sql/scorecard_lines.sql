-- requires: clean_sales_detail, product_attributes, clean_sales_abstract
-- Scorecard lines of May 2023 with product attributes, the NEW flag and pack-adjusted quantity.
WITH base AS (
  SELECT c.source_file, c.row_pos, c.billdate, c.alternatestorecode, c.storecode, COALESCE(c.username, '0') AS username,
         c.billnumber, c.customercode, c.productcode, c.productname, c.department, c.promotionname,
         c.quantity AS rawquantity, CASE WHEN c.productcode = 3905 THEN 0 ELSE c.quantity END AS quantity,
         c.amount, c.costofsale, c.basevalue,
         p.mislabel, COALESCE(p.acutechronic, 'Acute') AS therapy, COALESCE(p.multivitamin, false) AS mv,
         COALESCE(contains(c.promotionname, 'SCHEME'), false) AS scheme,
         COALESCE(h.newcustomertype = 'NEW', false) AS is_new
  FROM clean_sales_detail c
  LEFT JOIN product_attributes p ON p.productcode = c.productcode
  LEFT JOIN clean_sales_abstract h ON h.storecode = c.storecode AND h.billdate = c.billdate AND h.billnumber = c.billnumber
  WHERE c.billseries = 'SC' AND c.amount > 0 AND c.billdate BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
)
SELECT *,
  CAST(CASE WHEN scheme AND productcode IN (9944, 9947) THEN quantity / 5
            WHEN scheme AND productcode = 15828 THEN quantity / 2 ELSE quantity END AS DECIMAL(18,4)) AS qty,
  scheme AND productcode IN (9944, 4535, 15828, 18686, 18746, 18542, 18707, 9947) AS offer,
  productcode = 18542 AND COALESCE(contains(promotionname, 'Disc 2 Perc'), false) AS disc,
  COALESCE(contains(mislabel, 'Generic') OR contains(mislabel, 'Private'), false) AS gen,
  COALESCE(mislabel = 'Branded OTC', false) AS brandedotc,
  COALESCE(mislabel = 'Generic OTC', false) AS genotc,
  COALESCE(mislabel IN ('Generic Medicine', 'Private Label'), false) AS genmed,
  COALESCE(mislabel IN ('Branded Direct Medicine', 'Branded Medicine'), false) AS brndmed,
  COALESCE(contains(mislabel, 'OTC'), false) AS otc,
  customercode IN (SELECT customercode FROM base b2 WHERE b2.is_new AND b2.therapy = 'Chronic' AND b2.customercode IS NOT NULL) AS cohort
FROM base
