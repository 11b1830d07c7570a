-- column_widths_by_po: reference query over the landed tables, for checking the Spark job.
WITH pk AS (SELECT DISTINCT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers WHERE NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL), inv AS (SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER, NULLIF(regexp_replace(INVOICE_DATE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_DATE, NULLIF(regexp_replace(INVOICE_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_AMOUNT, NULLIF(regexp_replace(CURRENCY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS CURRENCY, NULLIF(regexp_replace(STATUS, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS STATUS FROM invoice_headers),
pi AS (SELECT * FROM inv WHERE EXISTS (SELECT 1 FROM pk WHERE pk._book = inv._book AND pk.po = inv.PO_NUMBER)),
l AS (
  SELECT _book, PO_NUMBER, c."COLUMN", COALESCE(length(c.v), 0) AS len
  FROM pi, (SELECT UNNEST(['INVOICE_NUMBER', 'INVOICE_DATE', 'INVOICE_AMOUNT', 'CURRENCY', 'STATUS', 'PO_NUMBER']) AS "COLUMN",
                   UNNEST([pi.INVOICE_NUMBER, pi.INVOICE_DATE, pi.INVOICE_AMOUNT, pi.CURRENCY, pi.STATUS, pi.PO_NUMBER]) AS v) c
), p AS (SELECT _book, PO_NUMBER, "COLUMN", CAST(quantile_cont(len, 0.9) AS DOUBLE) AS P90 FROM l GROUP BY 1, 2, 3)
SELECT _book, PO_NUMBER, "COLUMN", P90, CAST(least(greatest(floor(P90) + 2, 10), 48) AS INTEGER) AS WIDTH FROM p
