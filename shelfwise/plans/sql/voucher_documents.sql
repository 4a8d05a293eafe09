-- requires: voucher_roles, resolve_master_ids
-- Every voucher header with its fields, ordered items and the first reason it cannot be emitted.
WITH hd AS (
  SELECT source_file, row_pos AS header_pos, layout, cells,
         CASE WHEN layout = 'service_lines' THEN CAST(try_strptime(ltrim(cells[1], chr(65279)), '%m/%d/%y') AS DATE)
              WHEN layout = 'credit_note_a' THEN CAST(try_strptime(cells[1], '%d/%m/%y') AS DATE)
              ELSE CAST(try_strptime(cells[1], '%d-%b-%y') AS DATE) END AS d,
         cells[2] AS party,
         CASE WHEN layout IN ('bill_a', 'bill_b', 'bill_c', 'vendor_credit_a', 'vendor_credit_b') THEN 'vendors' ELSE 'contacts' END AS pk,
         cells[CASE layout WHEN 'invoice_a' THEN 3 WHEN 'invoice_b' THEN 4 WHEN 'service_flat' THEN 4 WHEN 'service_lines' THEN 3
                WHEN 'bill_a' THEN 5 WHEN 'bill_b' THEN 3 WHEN 'bill_c' THEN 5 WHEN 'credit_note_a' THEN 2 WHEN 'credit_note_b' THEN 2
                WHEN 'credit_note_c' THEN 4 WHEN 'vendor_credit_a' THEN 2 WHEN 'vendor_credit_b' THEN 2 END + 1] AS number,
         CASE WHEN layout IN ('bill_b', 'bill_c') THEN
                CAST(CAST(COALESCE(TRY_CAST(NULLIF(cells[17], '') AS DECIMAL(18,2)), 0)
                        + COALESCE(TRY_CAST(NULLIF(cells[21], '') AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS VARCHAR)
              WHEN layout IN ('invoice_a', 'service_flat', 'service_lines', 'credit_note_a', 'credit_note_c') THEN cells[18]
              WHEN layout IN ('invoice_b', 'bill_a') THEN cells[17]
              WHEN layout = 'credit_note_b' THEN cells[22] END AS adjustment,
         CASE layout WHEN 'credit_note_a' THEN cells[4] WHEN 'credit_note_b' THEN cells[4] WHEN 'credit_note_c' THEN cells[6]
                     WHEN 'vendor_credit_a' THEN cells[4] WHEN 'vendor_credit_b' THEN cells[4] END AS reference,
         CASE WHEN layout IN ('bill_a', 'bill_b', 'bill_c') THEN cells[3] END AS supplier
  FROM voucher_roles WHERE role = 'header'
), ln AS (
  SELECT source_file, header_pos, row_pos, layout, cells[2] AS item,
         cells[CASE layout WHEN 'invoice_a' THEN 8 WHEN 'invoice_b' THEN 7 WHEN 'service_lines' THEN 8 WHEN 'bill_a' THEN 8
                WHEN 'bill_b' THEN 8 WHEN 'bill_c' THEN 8 WHEN 'credit_note_a' THEN 12 WHEN 'credit_note_b' THEN 12
                WHEN 'credit_note_c' THEN 10 WHEN 'vendor_credit_a' THEN 7 WHEN 'vendor_credit_b' THEN 12 END + 1] AS rate
  FROM voucher_roles WHERE role = 'line'
  UNION ALL
  SELECT source_file, header_pos, row_pos, layout, cells[2], CASE layout WHEN 'service_lines' THEN cells[10] ELSE cells[15] END
  FROM voucher_roles WHERE role = 'header' AND layout IN ('service_lines', 'service_flat')
), li AS (
  SELECT ln.*,
         layout NOT IN ('service_lines', 'service_flat') AS uses_items,
         layout IN ('bill_a', 'bill_b', 'bill_c', 'vendor_credit_a', 'vendor_credit_b') AS uses_tax,
         (SELECT id FROM resolve_master_ids m WHERE m.master_kind = 'items' AND m.name = ln.item) AS item_id,
         (SELECT id FROM resolve_master_ids m WHERE m.master_kind = 'taxes' AND m.name = split_part(ln.item, '_', 2)) AS tax_id,
         row_number() OVER (PARTITION BY source_file, header_pos ORDER BY row_pos) AS n
  FROM ln
), agg AS (
  SELECT source_file, header_pos,
         bool_or(uses_items AND item_id IS NULL) AS bad_item, bool_or(uses_tax AND tax_id IS NULL) AS bad_tax,
         list({'item_id': CASE WHEN uses_items THEN item_id ELSE 'SVC-1' END, 'rate': rate,
               'tax_id': CASE WHEN uses_tax THEN tax_id END, 'n': CAST(n AS INTEGER)} ORDER BY row_pos) AS items
  FROM li GROUP BY source_file, header_pos
), full_docs AS (
  SELECT hd.*, agg.items,
         (SELECT id FROM resolve_master_ids m WHERE m.master_kind = hd.pk AND m.name = hd.party) AS party_id,
         CASE WHEN layout IN ('credit_note_a', 'credit_note_c')
              THEN (SELECT arg_max(treatment, row_pos) FROM tax_treatment t WHERE t.name = hd.party)
              WHEN layout = 'credit_note_b' THEN 'registered' END AS treatment,
         COALESCE(agg.bad_item, false) AS bad_item, COALESCE(agg.bad_tax, false) AS bad_tax
  FROM hd LEFT JOIN agg USING (source_file, header_pos)
)
SELECT *, strftime(d, '%Y-%m-%d') AS date,
       CASE WHEN d IS NULL THEN 'bad_date' WHEN party_id IS NULL THEN 'unknown_party' WHEN bad_item THEN 'unknown_item'
            WHEN bad_tax THEN 'unknown_tax' WHEN layout IN ('credit_note_a', 'credit_note_b', 'credit_note_c') AND treatment IS NULL
            THEN 'unknown_treatment' END AS reason
FROM full_docs
