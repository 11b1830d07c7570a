-- amount_parse: reference query over the landed tables, for checking the Spark job.
WITH t AS (
  SELECT PO_AMOUNT AS TEXT FROM po_headers UNION SELECT INVOICE_AMOUNT FROM invoice_headers
  UNION SELECT QTY FROM po_lines UNION SELECT UNIT_PRICE FROM po_lines UNION SELECT LINE_TOTAL FROM po_lines
  UNION SELECT QTY FROM invoice_lines UNION SELECT UNIT_PRICE FROM invoice_lines UNION SELECT LINE_TOTAL FROM invoice_lines
)
SELECT TEXT, CAST(TRY_CAST(regexp_replace(TEXT, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS LOOSE, CAST(TRY_CAST(replace(replace(NULLIF(regexp_replace(TEXT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), ',', ''), ' ', '') AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS STRICT FROM t WHERE TEXT IS NOT NULL
