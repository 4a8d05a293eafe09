-- requires: ledger_voucher_lines
WITH vd AS (SELECT source_file, vch_no, vch_date AS voucher_date FROM ledger_voucher_lines WHERE position = 0)
SELECT date_trunc('month', vd.voucher_date)::DATE AS month, l.particulars,
       CAST(SUM(COALESCE(l.debit, 0)) AS DECIMAL(28,2)) AS debit, CAST(SUM(COALESCE(l.credit, 0)) AS DECIMAL(28,2)) AS credit,
       COUNT(*) AS lines
FROM ledger_voucher_lines l JOIN vd USING (source_file, vch_no)
GROUP BY ALL
