-- requires: voucher_roles
SELECT layout, number, COUNT(*) AS headers, COUNT(DISTINCT source_file) AS files FROM (
  SELECT layout, source_file,
         cells[CASE layout WHEN 'invoice_a' THEN 3 WHEN 'invoice_b' THEN 4 WHEN 'service_flat' THEN 4 WHEN 'service_lines' THEN 3
                WHEN 'bill_a' THEN 5 WHEN 'bill_b' THEN 3 WHEN 'bill_c' THEN 5 WHEN 'credit_note_a' THEN 2 WHEN 'credit_note_b' THEN 2
                WHEN 'credit_note_c' THEN 4 WHEN 'vendor_credit_a' THEN 2 WHEN 'vendor_credit_b' THEN 2 END + 1] AS number
  FROM voucher_roles WHERE role = 'header'
) h GROUP BY layout, number HAVING COUNT(*) > 1
