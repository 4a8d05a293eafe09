-- requires: voucher_roles
SELECT source_file, row_pos, layout, role, header_pos FROM voucher_roles
