-- distinct_pos: reference query over the landed tables, for checking the Spark job.
WITH d AS (
  SELECT _book, po AS PO_NUMBER, MIN(_row) AS FIRST_ROW
  FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers) t WHERE po IS NOT NULL GROUP BY _book, po
)
SELECT _book, PO_NUMBER, FIRST_ROW, row_number() OVER (PARTITION BY _book ORDER BY FIRST_ROW) AS ORDINAL FROM d
