-- requires: voucher_roles, voucher_documents
SELECT source_file, row_pos, layout, 'orphan_line' AS reason FROM voucher_roles WHERE role = 'orphan'
UNION ALL
SELECT source_file, header_pos AS row_pos, layout, reason FROM voucher_documents WHERE reason IS NOT NULL
