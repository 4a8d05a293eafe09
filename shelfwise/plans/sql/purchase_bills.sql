-- requires: voucher_documents
SELECT source_file, header_pos, date, party_id AS vendor_id, supplier AS supplier_name, number AS bill_number,
       '24' AS source_of_supply, '24' AS destination_of_supply, adjustment,
       list_transform(COALESCE(items, []), lambda x: {'item_id': x.item_id, 'rate': x.rate, 'itc_eligibility': 'eligible',
                      'quantity': '1', 'account_id': 'ACC-1', 'item_order': x.n, 'tax_id': x.tax_id}) AS line_items
FROM voucher_documents WHERE layout IN ('bill_a', 'bill_b', 'bill_c') AND reason IS NULL
