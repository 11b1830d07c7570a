-- po_invoice_items: reference query over the landed tables, for checking the Spark job.
WITH pk AS (SELECT DISTINCT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers WHERE NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL), it AS (SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE, NULLIF(regexp_replace(MATERIAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS MATERIAL, NULLIF(regexp_replace(DESCRIPTION, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS DESCRIPTION, NULLIF(regexp_replace(QTY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS QTY, NULLIF(regexp_replace(UNIT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS UNIT, NULLIF(regexp_replace(UNIT_PRICE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS UNIT_PRICE, NULLIF(regexp_replace(LINE_TOTAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE_TOTAL FROM invoice_lines),
h AS (SELECT _book, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM invoice_headers)
SELECT it._book, it._row, h.po AS PO_NUMBER, it.INVOICE_NUMBER, it.LINE, it.MATERIAL, it.DESCRIPTION, it.QTY,
       it.UNIT, it.UNIT_PRICE, it.LINE_TOTAL
FROM it JOIN h ON it._book = h._book AND it.INVOICE_NUMBER = h.inv
WHERE EXISTS (SELECT 1 FROM pk WHERE pk._book = h._book AND pk.po = h.po)
