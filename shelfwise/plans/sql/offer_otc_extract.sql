-- requires: scorecard_lines
SELECT source_file, row_pos, billdate, alternatestorecode, username, billnumber, productcode, productname, quantity, amount,
       CASE WHEN offer OR disc THEN qty END AS offerqty, CASE WHEN offer THEN amount END AS offersale,
       CASE WHEN otc THEN amount END AS otcsale, CASE WHEN otc THEN qty END AS otcqty, costofsale, basevalue
FROM scorecard_lines
