-- lite_po_summary: reference query over the landed tables, for checking the Spark job.
WITH a AS (
  SELECT _book, po, arg_min_null(amt, _row) AS amt
  FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, TRY_CAST(replace(replace(NULLIF(regexp_replace(PO_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), ',', ''), ' ', '') AS DECIMAL(38,6)) AS amt FROM po_headers) t
  WHERE po IS NOT NULL GROUP BY _book, po
), i AS (
  SELECT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, SUM(TRY_CAST(replace(replace(NULLIF(regexp_replace(INVOICE_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), ',', ''), ' ', '') AS DECIMAL(38,6))) AS inv FROM invoice_headers GROUP BY 1, 2
)
SELECT a._book, a.po AS PO_NUMBER, CAST(a.amt AS DECIMAL(38,6)) AS PO_AMOUNT, CAST(COALESCE(i.inv, 0) AS DECIMAL(38,6)) AS INVOICED,
       CAST(a.amt - COALESCE(i.inv, 0) AS DECIMAL(38,6)) AS VARIANCE
FROM a LEFT JOIN i ON a._book = i._book AND a.po = i.po
