-- orphan_invoices: reference query over the landed tables, for checking the Spark job.
WITH pk AS (SELECT DISTINCT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers WHERE NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL), inv AS (
  SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER,
         CAST(TRY_CAST(regexp_replace(INVOICE_AMOUNT, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS AMOUNT FROM invoice_headers)
SELECT *, CASE WHEN PO_NUMBER IS NULL THEN 'NO_PO' ELSE 'UNKNOWN_PO' END AS REASON
FROM inv WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk._book = inv._book AND pk.po = inv.PO_NUMBER)
