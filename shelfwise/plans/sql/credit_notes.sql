-- requires: voucher_documents
SELECT source_file, header_pos, date, party_id AS customer_id, number AS creditnote_number, false AS is_draft,
       false AS is_inclusive_tax, reference AS reference_number, adjustment, treatment AS reference_invoice_type,
       'sales_return' AS gst_reason, 'adjustment' AS adjustment_description,
       list_transform(COALESCE(items, []), lambda x: {'item_id': x.item_id, 'rate': x.rate, 'quantity': '1', 'item_order': x.n}) AS line_items
FROM voucher_documents WHERE layout IN ('credit_note_a', 'credit_note_b', 'credit_note_c') AND reason IS NULL
