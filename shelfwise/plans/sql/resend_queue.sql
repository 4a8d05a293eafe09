-- requires: voucher_documents
WITH docs AS (
  SELECT CASE WHEN layout IN ('invoice_a', 'invoice_b', 'service_flat', 'service_lines') THEN 'invoices'
              WHEN layout IN ('bill_a', 'bill_b', 'bill_c') THEN 'bills'
              WHEN layout LIKE 'credit_note%' THEN 'creditnotes' ELSE 'vendorcredits' END AS doc_type,
         CASE WHEN layout IN ('invoice_a', 'invoice_b', 'service_flat', 'service_lines') THEN replace(number, '_', '-') ELSE number END AS document_number,
         source_file, header_pos
  FROM voucher_documents WHERE reason IS NULL
)
SELECT d.doc_type, d.document_number, d.source_file, d.header_pos,
       CASE WHEN EXISTS (SELECT 1 FROM delivery_log l WHERE l.doc_type = d.doc_type AND l.document_number = d.document_number)
            THEN 'failed' ELSE 'new' END AS state
FROM docs d
WHERE NOT EXISTS (SELECT 1 FROM delivery_log l WHERE l.doc_type = d.doc_type AND l.document_number = d.document_number
                  AND l.status BETWEEN 200 AND 299)
