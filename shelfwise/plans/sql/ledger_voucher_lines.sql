-- Ledger rows (first row of each sheet dropped) with their carried-down voucher number and position.
WITH d AS (
  SELECT * FROM ledger_rows l
  WHERE row_pos > (SELECT MIN(row_pos) FROM ledger_rows f WHERE f.source_file = l.source_file)
), n AS (
  SELECT d.*, (SELECT arg_max(p.vch_no, p.row_pos) FROM d p
               WHERE p.source_file = d.source_file AND p.row_pos <= d.row_pos AND p.vch_no IS NOT NULL) AS v
  FROM d
)
SELECT source_file, v AS vch_no,
       CAST(row_number() OVER (PARTITION BY source_file, v ORDER BY row_pos) - 1 AS INTEGER) AS position,
       row_pos, vch_date, particulars, vch_type, debit, credit
FROM n WHERE v IS NOT NULL
