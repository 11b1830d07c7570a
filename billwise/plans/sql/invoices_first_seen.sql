-- invoices_first_seen: reference query over the landed tables, for checking the Spark job.
WITH f AS (
  SELECT _book, po AS PO_NUMBER, inv AS INVOICE_NUMBER, MIN(_row) AS FIRST_ROW
  FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv FROM invoice_headers) t
  WHERE po IS NOT NULL AND inv IS NOT NULL GROUP BY 1, 2, 3
), n AS (SELECT *, row_number() OVER (PARTITION BY _book, PO_NUMBER ORDER BY FIRST_ROW) AS ORDINAL FROM f)
SELECT *, ORDINAL = 1 AS IS_DEFAULT FROM n
