-- orphan_invoice_items: reference query over the landed tables, for checking the Spark job.
WITH h AS (SELECT DISTINCT _book, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv FROM invoice_headers),
it AS (SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE,
              CAST(TRY_CAST(regexp_replace(LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS AMOUNT FROM invoice_lines)
SELECT * FROM it WHERE NOT EXISTS (SELECT 1 FROM h WHERE h._book = it._book AND h.inv = it.INVOICE_NUMBER)
