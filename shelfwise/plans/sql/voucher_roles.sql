-- Every voucher row of a known layout with its cells, role and owning header.
WITH m AS (
  SELECT source_file, row_pos, cells, split_part(source_file, '/', 1) AS layout,
         CASE split_part(source_file, '/', 1)
           WHEN 'invoice_a' THEN 3 WHEN 'invoice_b' THEN 4 WHEN 'service_lines' THEN 3
           WHEN 'bill_a' THEN 4 WHEN 'bill_b' THEN 4 WHEN 'bill_c' THEN 4
           WHEN 'credit_note_a' THEN 2 WHEN 'credit_note_b' THEN 2 WHEN 'credit_note_c' THEN 4
           WHEN 'vendor_credit_a' THEN 2 WHEN 'vendor_credit_b' THEN 2 END AS marker,
         row_pos = MIN(row_pos) OVER (PARTITION BY source_file) AS is_first
  FROM voucher_rows
  WHERE split_part(source_file, '/', 1) IN ('invoice_a', 'invoice_b', 'service_flat', 'service_lines', 'bill_a', 'bill_b',
        'bill_c', 'credit_note_a', 'credit_note_b', 'credit_note_c', 'vendor_credit_a', 'vendor_credit_b')
), k AS (
  SELECT *, CASE
      WHEN is_first AND layout IN ('credit_note_a', 'credit_note_c', 'vendor_credit_a') THEN 'title'
      WHEN cells[2] = 'Grand Total' THEN 'total'
      WHEN layout = 'service_flat' THEN 'header'
      WHEN COALESCE(cells[marker + 1], '') <> '' THEN 'header' END AS role0
  FROM m
), h AS (
  SELECT k.*, (SELECT MAX(p.row_pos) FROM k p WHERE p.source_file = k.source_file AND p.row_pos <= k.row_pos
               AND p.role0 = 'header') AS hp
  FROM k
)
SELECT source_file, row_pos, layout, cells, role, CASE WHEN role IN ('header', 'line') THEN hp END AS header_pos
FROM (SELECT *, COALESCE(role0, CASE WHEN hp IS NOT NULL THEN 'line' ELSE 'orphan' END) AS role FROM h) x
