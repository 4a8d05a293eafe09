-- requires: purchase_bills, failed_documents
SELECT source_file, header_pos, bill_number, vendor_id, CAST(len(line_items) AS INTEGER) AS line_count
FROM purchase_bills WHERE bill_number IN (SELECT document_number FROM failed_documents WHERE doc_type = 'bills')
