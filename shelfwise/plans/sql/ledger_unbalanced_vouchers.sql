-- requires: ledger_voucher_lines
SELECT source_file, vch_no, debit, credit, CAST(debit - credit AS DECIMAL(28,2)) AS difference FROM (
  SELECT source_file, vch_no, CAST(SUM(COALESCE(debit, 0)) AS DECIMAL(28,2)) AS debit,
         CAST(SUM(COALESCE(credit, 0)) AS DECIMAL(28,2)) AS credit
  FROM ledger_voucher_lines GROUP BY ALL
) s WHERE debit <> credit
