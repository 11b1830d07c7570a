-- normalize_cells: reference query over the landed tables, for checking the Spark job.
SELECT NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER, NULLIF(regexp_replace(INVOICE_DATE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_DATE, NULLIF(regexp_replace(INVOICE_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_AMOUNT, NULLIF(regexp_replace(CURRENCY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS CURRENCY, NULLIF(regexp_replace(STATUS, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS STATUS, NULLIF(regexp_replace(_book, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS _book, _row, _loaded_at FROM invoice_headers
