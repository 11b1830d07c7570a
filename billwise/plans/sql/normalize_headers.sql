-- normalize_headers: reference query over the landed tables, for checking the Spark job.
WITH h AS (
  SELECT upload_id, sheet_index, unnest(cells) AS RAW, unnest(range(len(cells))) AS POSITION
  FROM sheet_rows WHERE _row = 0
), hn AS (
  SELECT upload_id, sheet_index, CAST(POSITION AS INTEGER) AS POSITION, RAW,
         regexp_replace(CASE WHEN RAW IS NULL THEN 'Unnamed: ' || CAST(POSITION AS VARCHAR)
                             WHEN k > 0 THEN RAW || '.' || CAST(k AS VARCHAR) ELSE RAW END,
                        '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS NAME
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, sheet_index, RAW ORDER BY POSITION) - 1 AS k FROM h) t
)
SELECT * FROM hn
