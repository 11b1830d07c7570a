-- po_amount_strict: reference query over the landed tables, for checking the Spark job.
SELECT _book, po AS PO_NUMBER, MIN(_row) AS FIRST_ROW, CAST(arg_min_null(amt, _row) AS DECIMAL(38,6)) AS PO_AMOUNT
FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, TRY_CAST(replace(replace(NULLIF(regexp_replace(PO_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), ',', ''), ' ', '') AS DECIMAL(38,6)) AS amt FROM po_headers) t
WHERE po IS NOT NULL GROUP BY _book, po
