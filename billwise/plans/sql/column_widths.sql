-- column_widths: reference query over the landed tables, for checking the Spark job.
WITH l AS (
  SELECT 'PO_NUMBER' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
  UNION ALL SELECT 'LINE' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
  UNION ALL SELECT 'MATERIAL' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(MATERIAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
  UNION ALL SELECT 'DESCRIPTION' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(DESCRIPTION, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
  UNION ALL SELECT 'QTY' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(QTY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
  UNION ALL SELECT 'UNIT_PRICE' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(UNIT_PRICE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
  UNION ALL SELECT 'LINE_TOTAL' AS "COLUMN", COALESCE(length(NULLIF(regexp_replace(LINE_TOTAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '')), 0) AS len FROM po_lines
), p AS (SELECT "COLUMN", CAST(quantile_cont(len, 0.9) AS DOUBLE) AS P90 FROM l GROUP BY "COLUMN")
SELECT "COLUMN", P90, CAST(least(greatest(floor(P90) + 2, 10), 48) AS INTEGER) AS WIDTH FROM p
