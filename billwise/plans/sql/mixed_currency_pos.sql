-- mixed_currency_pos: reference query over the landed tables, for checking the Spark job.
WITH pk AS (SELECT DISTINCT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers WHERE NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL), inv AS (
  SELECT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, upper(NULLIF(regexp_replace(CURRENCY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')) AS code FROM invoice_headers
), pi AS (SELECT * FROM inv WHERE EXISTS (SELECT 1 FROM pk WHERE pk._book = inv._book AND pk.po = inv.po))
SELECT _book, po AS PO_NUMBER, array_to_string(list_sort(list_distinct(list(code))), ',') AS CURRENCIES, COUNT(*) AS INVOICES
FROM pi GROUP BY _book, po HAVING COUNT(DISTINCT code) >= 2
