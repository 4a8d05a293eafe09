-- Distinct dump rows refused by cleaning, with the first failing rule.
SELECT source_file, row_pos, reason FROM (
  SELECT DISTINCT source_file, row_pos,
    CASE
      WHEN alternatestorecode IS NULL OR storecode IS NULL THEN 'missing_store'
      WHEN alternatestorecode = 'MKWS' THEN 'excluded_store'
      WHEN NOT (alternatestorecode = 'HO' OR regexp_full_match(alternatestorecode, '[0-9]+')) THEN 'bad_store'
      WHEN billseries NOT IN ('SC', 'SR') THEN 'other_series'
      WHEN billdate IS NULL OR NOT regexp_full_match(billdate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           OR try_strptime(billdate, '%d/%m/%Y') IS NULL THEN 'bad_date'
    END AS reason
  FROM sales_detail
) r WHERE reason IS NOT NULL
