-- invoiced_total: reference query over the landed tables, for checking the Spark job.
SELECT _book, po AS PO_NUMBER, CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,6)) AS INVOICED, COUNT(*) AS INVOICE_ROWS
FROM (SELECT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, TRY_CAST(regexp_replace(INVOICE_AMOUNT, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS amt FROM invoice_headers) t
WHERE po IS NOT NULL GROUP BY _book, po
