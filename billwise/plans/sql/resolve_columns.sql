-- resolve_columns: reference query over the landed tables, for checking the Spark job.
WITH sh AS (
  SELECT upload_id, any_value(_book) AS _book, sheet, sheet_index,
         first(list_transform(cells, lambda c: NULLIF(regexp_replace(c, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''))) FILTER (WHERE _row = 0) AS names,
         count(*) FILTER (WHERE _row >= 1) AS data_rows
  FROM sheet_rows GROUP BY upload_id, sheet, sheet_index
), shp AS (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY sheet_index) - 1 AS pos,
         lower(replace(sheet, ' ', '')) AS sq FROM sh
), rules(role, rk, target, kind) AS (VALUES
  ('POs', 0, 'POs', 'exact'), ('POs', 1, 'pos', 'fuzzy'), ('POs', 2, '0', 'pos'),
  ('Invoices', 0, 'Invoices', 'exact'), ('Invoices', 1, 'invoices', 'fuzzy'), ('Invoices', 2, '1', 'pos'),
  ('Invoices', 3, '0', 'pos'),
  ('InvoiceItems', 0, 'InvoiceItems', 'exact'), ('InvoiceItems', 1, 'invoiceitems', 'fuzzy'),
  ('POItems', 0, 'POItems', 'exact'), ('POItems', 1, 'poitems', 'fuzzy'), ('POItems', 2, 'PO_Items', 'exact'),
  ('POItems', 3, 'po_items', 'fuzzy'), ('POItems', 4, 'POLines', 'exact'), ('POItems', 5, 'polines', 'fuzzy')
), cand AS (
  SELECT shp.*, rules.role, rules.rk FROM shp JOIN rules ON
    (rules.kind = 'exact' AND shp.sheet = rules.target)
    OR (rules.kind = 'fuzzy' AND contains(shp.sq, rules.target))
    OR (rules.kind = 'pos' AND shp.pos = CAST(rules.target AS INTEGER))
), rs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, role ORDER BY rk, sheet_index) AS rn FROM cand) t
  WHERE rn = 1
), h AS (
  SELECT upload_id, sheet_index, unnest(cells) AS RAW, unnest(range(len(cells))) AS POSITION
  FROM sheet_rows WHERE _row = 0
), hn AS (
  SELECT upload_id, sheet_index, CAST(POSITION AS INTEGER) AS POSITION, RAW,
         regexp_replace(CASE WHEN RAW IS NULL THEN 'Unnamed: ' || CAST(POSITION AS VARCHAR)
                             WHEN k > 0 THEN RAW || '.' || CAST(k AS VARCHAR) ELSE RAW END,
                        '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS NAME
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, sheet_index, RAW ORDER BY POSITION) - 1 AS k FROM h) t
), hl AS (
  SELECT upload_id, sheet_index, list(NAME) AS names FROM hn GROUP BY upload_id, sheet_index
)
SELECT rs.upload_id, 'POItems' AS ROLE, 'PO_NUMBER' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'PO_NUMBER') THEN 'PO_NUMBER' END, CASE WHEN list_contains(hl.names, 'PO No') THEN 'PO No' END, CASE WHEN list_contains(hl.names, 'PONUMBER') THEN 'PONUMBER' END, CASE WHEN list_contains(hl.names, 'PO') THEN 'PO' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'POItems' AS ROLE, 'LINE' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'LINE') THEN 'LINE' END, CASE WHEN list_contains(hl.names, 'LINE_NO') THEN 'LINE_NO' END, CASE WHEN list_contains(hl.names, 'ITEM') THEN 'ITEM' END, CASE WHEN list_contains(hl.names, 'ITEM_NO') THEN 'ITEM_NO' END, CASE WHEN list_contains(hl.names, 'PO_LINE') THEN 'PO_LINE' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'POItems' AS ROLE, 'QTY' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'QTY') THEN 'QTY' END, CASE WHEN list_contains(hl.names, 'ORDER_QTY') THEN 'ORDER_QTY' END, CASE WHEN list_contains(hl.names, 'QUANTITY') THEN 'QUANTITY' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'POItems' AS ROLE, 'UNIT_PRICE' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'UNIT_PRICE') THEN 'UNIT_PRICE' END, CASE WHEN list_contains(hl.names, 'PRICE') THEN 'PRICE' END, CASE WHEN list_contains(hl.names, 'UNITPRICE') THEN 'UNITPRICE' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'POItems' AS ROLE, 'LINE_TOTAL' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'LINE_TOTAL') THEN 'LINE_TOTAL' END, CASE WHEN list_contains(hl.names, 'TOTAL') THEN 'TOTAL' END, CASE WHEN list_contains(hl.names, 'AMOUNT') THEN 'AMOUNT' END, CASE WHEN list_contains(hl.names, 'LINEAMOUNT') THEN 'LINEAMOUNT' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'POItems' AS ROLE, 'MATERIAL' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'MATERIAL') THEN 'MATERIAL' END, CASE WHEN list_contains(hl.names, 'SKU') THEN 'SKU' END, CASE WHEN list_contains(hl.names, 'ITEM_CODE') THEN 'ITEM_CODE' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'POItems' AS ROLE, 'DESCRIPTION' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'DESCRIPTION') THEN 'DESCRIPTION' END, CASE WHEN list_contains(hl.names, 'DESC') THEN 'DESC' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'POItems'
UNION ALL SELECT rs.upload_id, 'InvoiceItems' AS ROLE, 'LINE' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'LINE') THEN 'LINE' END, CASE WHEN list_contains(hl.names, 'LINE_NO') THEN 'LINE_NO' END, CASE WHEN list_contains(hl.names, 'ITEM') THEN 'ITEM' END, CASE WHEN list_contains(hl.names, 'ITEM_NO') THEN 'ITEM_NO' END, CASE WHEN list_contains(hl.names, 'PO_LINE') THEN 'PO_LINE' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'InvoiceItems'
UNION ALL SELECT rs.upload_id, 'InvoiceItems' AS ROLE, 'QTY' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'QTY') THEN 'QTY' END, CASE WHEN list_contains(hl.names, 'QUANTITY') THEN 'QUANTITY' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'InvoiceItems'
UNION ALL SELECT rs.upload_id, 'InvoiceItems' AS ROLE, 'LINE_TOTAL' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'LINE_TOTAL') THEN 'LINE_TOTAL' END, CASE WHEN list_contains(hl.names, 'TOTAL') THEN 'TOTAL' END, CASE WHEN list_contains(hl.names, 'AMOUNT') THEN 'AMOUNT' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'InvoiceItems'
UNION ALL SELECT rs.upload_id, 'InvoiceItems' AS ROLE, 'UNIT_PRICE' AS CANONICAL, COALESCE(CASE WHEN list_contains(hl.names, 'UNIT_PRICE') THEN 'UNIT_PRICE' END, CASE WHEN list_contains(hl.names, 'PRICE') THEN 'PRICE' END, NULL) AS SOURCE
  FROM rs LEFT JOIN hl ON rs.upload_id = hl.upload_id AND rs.sheet_index = hl.sheet_index WHERE rs.role = 'InvoiceItems'
