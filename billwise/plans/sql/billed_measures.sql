-- billed_measures: reference query over the landed tables, for checking the Spark job.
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
), s AS (SELECT rs.*, COALESCE(CASE WHEN list_contains(rs.names, 'INVOICE_NUMBER') THEN 'INVOICE_NUMBER' END, NULL) AS src_INVOICE_NUMBER, COALESCE(CASE WHEN list_contains(rs.names, 'LINE') THEN 'LINE' END, CASE WHEN list_contains(rs.names, 'LINE_NO') THEN 'LINE_NO' END, CASE WHEN list_contains(rs.names, 'ITEM') THEN 'ITEM' END, CASE WHEN list_contains(rs.names, 'ITEM_NO') THEN 'ITEM_NO' END, CASE WHEN list_contains(rs.names, 'PO_LINE') THEN 'PO_LINE' END, NULL) AS src_LINE, COALESCE(CASE WHEN list_contains(rs.names, 'MATERIAL') THEN 'MATERIAL' END, NULL) AS src_MATERIAL, COALESCE(CASE WHEN list_contains(rs.names, 'DESCRIPTION') THEN 'DESCRIPTION' END, NULL) AS src_DESCRIPTION, COALESCE(CASE WHEN list_contains(rs.names, 'QTY') THEN 'QTY' END, CASE WHEN list_contains(rs.names, 'QUANTITY') THEN 'QUANTITY' END, NULL) AS src_QTY, COALESCE(CASE WHEN list_contains(rs.names, 'UNIT') THEN 'UNIT' END, NULL) AS src_UNIT, COALESCE(CASE WHEN list_contains(rs.names, 'UNIT_PRICE') THEN 'UNIT_PRICE' END, CASE WHEN list_contains(rs.names, 'PRICE') THEN 'PRICE' END, NULL) AS src_UNIT_PRICE, COALESCE(CASE WHEN list_contains(rs.names, 'LINE_TOTAL') THEN 'LINE_TOTAL' END, CASE WHEN list_contains(rs.names, 'TOTAL') THEN 'TOTAL' END, CASE WHEN list_contains(rs.names, 'AMOUNT') THEN 'AMOUNT' END, NULL) AS src_LINE_TOTAL FROM rs WHERE rs.role = 'InvoiceItems'), li AS (
SELECT r.upload_id, r._book, r._row, CASE WHEN s.src_INVOICE_NUMBER IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_INVOICE_NUMBER)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS INVOICE_NUMBER, CASE WHEN s.src_LINE IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_LINE)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS LINE, CASE WHEN s.src_MATERIAL IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_MATERIAL)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS MATERIAL, CASE WHEN s.src_DESCRIPTION IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_DESCRIPTION)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS DESCRIPTION, CASE WHEN s.src_QTY IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_QTY)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS QTY, CASE WHEN s.src_UNIT IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_UNIT)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS UNIT, CASE WHEN s.src_UNIT_PRICE IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_UNIT_PRICE)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS UNIT_PRICE, CASE WHEN s.src_LINE_TOTAL IS NOT NULL THEN NULLIF(regexp_replace(r.cells[list_position(s.names, s.src_LINE_TOTAL)], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS LINE_TOTAL, s.src_LINE IS NOT NULL AS HAS_LINE, s.src_QTY IS NOT NULL AS HAS_QTY, s.src_LINE_TOTAL IS NOT NULL AS HAS_TOTAL, s.src_UNIT_PRICE IS NOT NULL AS HAS_PRICE
FROM sheet_rows r JOIN s ON r.upload_id = s.upload_id AND r.sheet_index = s.sheet_index
WHERE r._row >= 1 
)
SELECT upload_id, _row,
  CAST(CASE WHEN HAS_QTY THEN TRY_CAST(regexp_replace(QTY, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS BQTY,
  CAST(CASE WHEN HAS_TOTAL THEN TRY_CAST(regexp_replace(LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) WHEN HAS_QTY AND HAS_PRICE THEN TRY_CAST(regexp_replace(QTY, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) * TRY_CAST(regexp_replace(UNIT_PRICE, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) ELSE 0 END AS DECIMAL(38,6)) AS BAMT
FROM li
