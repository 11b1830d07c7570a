-- po_search_page: reference query over the landed tables, for checking the Spark job.
WITH d AS (
  SELECT _book, po AS PO_NUMBER, MIN(_row) AS FIRST_ROW
  FROM (SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers) t WHERE po IS NOT NULL GROUP BY _book, po
), m AS (
  SELECT _book, PO_NUMBER, FIRST_ROW, row_number() OVER (ORDER BY _book, FIRST_ROW) AS RANK
  FROM d WHERE contains(lower(PO_NUMBER), lower('sr-000'))
), f AS (SELECT * FROM m WHERE RANK <= 500)
SELECT RANK, _book, PO_NUMBER, (SELECT COUNT(*) FROM f) AS TOTAL,
       CASE WHEN (SELECT COUNT(*) FROM f) = 0 THEN 1 ELSE ((SELECT COUNT(*) FROM f) - 1) // 100 + 1 END AS PAGES
FROM f WHERE RANK BETWEEN 1 AND 100
