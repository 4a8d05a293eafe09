-- requires: voucher_documents
SELECT source_file, header_pos, date, party_id AS vendor_id, number AS vendor_credit_number, false AS tax_override,
       reference AS gst_no, false AS is_inclusive_tax, 'registered' AS reference_invoice_type, reference AS reference_number,
       list_transform(COALESCE(items, []), lambda x: {'item_id': x.item_id, 'rate': x.rate, 'itc_eligibility': 'eligible',
                      'quantity': '1', 'item_order': x.n, 'tax_id': x.tax_id}) AS line_items
FROM voucher_documents WHERE layout IN ('vendor_credit_a', 'vendor_credit_b') AND reason IS NULL
