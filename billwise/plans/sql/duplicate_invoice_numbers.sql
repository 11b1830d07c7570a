-- duplicate_invoice_numbers: reference query over the landed tables, for checking the Spark job.
SELECT _book, inv AS INVOICE_NUMBER, COUNT(*) AS ROWS, COUNT(DISTINCT po) AS POS,
       COUNT(*) - COUNT(DISTINCT _row) AS EXACT_REPEATS
FROM (SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM invoice_headers) t
WHERE inv IS NOT NULL GROUP BY _book, inv HAVING COUNT(*) > 1
