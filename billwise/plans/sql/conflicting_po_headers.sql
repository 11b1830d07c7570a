-- conflicting_po_headers: reference query over the landed tables, for checking the Spark job.
SELECT _book, po AS PO_NUMBER, COUNT(*) AS ROWS, CAST(COALESCE(arg_min_null(amt, _row), 0) AS DECIMAL(38,6)) AS FIRST_AMOUNT,
       CAST(MIN(amt) AS DECIMAL(38,6)) AS MIN_AMOUNT, CAST(MAX(amt) AS DECIMAL(38,6)) AS MAX_AMOUNT
FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, TRY_CAST(regexp_replace(PO_AMOUNT, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS amt FROM po_headers) t
WHERE po IS NOT NULL GROUP BY _book, po
HAVING COUNT(DISTINCT amt) + MAX(CASE WHEN amt IS NULL THEN 1 ELSE 0 END) >= 2
