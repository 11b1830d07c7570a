-- paginate: reference query over the landed tables, for checking the Spark job.
WITH t AS (
  SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER FROM invoice_headers
), n AS (
  SELECT _book, _row, PO_NUMBER, row_number() OVER (PARTITION BY _book, PO_NUMBER ORDER BY _row) AS POSITION,
         COUNT(*) OVER (PARTITION BY _book, PO_NUMBER) AS TOTAL
  FROM t WHERE PO_NUMBER IS NOT NULL
)
SELECT _book, _row, PO_NUMBER, POSITION, (POSITION - 1) // 100 + 1 AS PAGE, TOTAL, (TOTAL - 1) // 100 + 1 AS PAGES FROM n
