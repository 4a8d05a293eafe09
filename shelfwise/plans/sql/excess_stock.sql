-- requires: stock_valuation
WITH mm AS (SELECT DISTINCT storecode, productcode, maxstock FROM allminmax)
SELECT v.storecode, v.alternatestorecode, v.productcode, v.stock, mm.maxstock,
       CAST(CASE WHEN v.stock - 2 * mm.maxstock > 0 THEN v.stock - 2 * mm.maxstock END AS BIGINT) AS excess,
       CASE WHEN mm.storecode IS NOT NULL THEN 'MinMax' ELSE 'Non-MinMax' END AS mm_category
FROM stock_valuation v LEFT JOIN mm ON mm.storecode = v.storecode AND mm.productcode = v.productcode
