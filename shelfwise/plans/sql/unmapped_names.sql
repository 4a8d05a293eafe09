-- requires: voucher_roles, resolve_master_ids
WITH wanted AS (
  SELECT CASE WHEN layout IN ('bill_a', 'bill_b', 'bill_c', 'vendor_credit_a', 'vendor_credit_b') THEN 'vendors' ELSE 'contacts' END AS kind,
         cells[2] AS name
  FROM voucher_roles WHERE role = 'header'
  UNION ALL
  SELECT 'items', cells[2] FROM voucher_roles WHERE role = 'line' AND layout NOT IN ('service_lines', 'service_flat')
  UNION ALL
  SELECT 'taxes', split_part(cells[2], '_', 2) FROM voucher_roles
  WHERE role = 'line' AND layout IN ('bill_a', 'bill_b', 'bill_c', 'vendor_credit_a', 'vendor_credit_b')
)
SELECT kind, name, COUNT(*) AS rows FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM resolve_master_ids m WHERE m.master_kind = w.kind AND m.name = w.name)
GROUP BY kind, name
UNION ALL
SELECT 'treatment', cells[2], COUNT(*) FROM voucher_roles v
WHERE role = 'header' AND layout IN ('credit_note_a', 'credit_note_c')
  AND NOT EXISTS (SELECT 1 FROM tax_treatment t WHERE t.name = v.cells[2])
GROUP BY cells[2]
