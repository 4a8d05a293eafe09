-- requires: voucher_documents
SELECT source_file, header_pos, date, party_id AS customer_id, replace(number, '_', '-') AS invoice_number,
       '24' AS source_of_supply, adjustment, false AS is_inclusive_tax,
       list_transform(COALESCE(items, []), lambda x: {'item_id': x.item_id, 'rate': x.rate, 'quantity': '1', 'item_order': x.n}) AS line_items
FROM voucher_documents WHERE layout IN ('service_flat') AND reason IS NULL
