-- lite_pattern_totals: reference query over the landed tables, for checking the Spark job.
WITH m AS (
  SELECT _book, TRY_CAST(replace(replace(NULLIF(regexp_replace(INVOICE_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), ',', ''), ' ', '') AS DECIMAL(38,6)) AS amt FROM invoice_headers WHERE regexp_full_match(NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), '4799000001', 'i')
), i AS (SELECT _book, COALESCE(SUM(amt), 0) AS inv FROM m GROUP BY _book),
a AS (
  SELECT _book, arg_min_null(amt, _row) AS amt
  FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, TRY_CAST(replace(replace(NULLIF(regexp_replace(PO_AMOUNT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), ',', ''), ' ', '') AS DECIMAL(38,6)) AS amt FROM po_headers) t
  WHERE po = '4799000001' GROUP BY _book
)
SELECT i._book, CAST(i.inv AS DECIMAL(38,6)) AS INVOICED, CAST(a.amt AS DECIMAL(38,6)) AS PO_AMOUNT, CAST(a.amt - i.inv AS DECIMAL(38,6)) AS VARIANCE
FROM i LEFT JOIN a ON i._book = a._book
