-- landed_invoices: reference query over the landed tables, for checking the Spark job.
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
)
SELECT r.upload_id, r._book, r._row, CASE WHEN list_contains(rs.names, 'INVOICE_NUMBER') THEN NULLIF(regexp_replace(r.cells[list_position(rs.names, 'INVOICE_NUMBER')], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS INVOICE_NUMBER, CASE WHEN list_contains(rs.names, 'PO_NUMBER') THEN NULLIF(regexp_replace(r.cells[list_position(rs.names, 'PO_NUMBER')], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS PO_NUMBER, CASE WHEN list_contains(rs.names, 'INVOICE_DATE') THEN NULLIF(regexp_replace(r.cells[list_position(rs.names, 'INVOICE_DATE')], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS INVOICE_DATE, CASE WHEN list_contains(rs.names, 'INVOICE_AMOUNT') THEN NULLIF(regexp_replace(r.cells[list_position(rs.names, 'INVOICE_AMOUNT')], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS INVOICE_AMOUNT, CASE WHEN list_contains(rs.names, 'CURRENCY') THEN NULLIF(regexp_replace(r.cells[list_position(rs.names, 'CURRENCY')], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS CURRENCY, CASE WHEN list_contains(rs.names, 'STATUS') THEN NULLIF(regexp_replace(r.cells[list_position(rs.names, 'STATUS')], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') END AS STATUS
FROM sheet_rows r JOIN rs ON r.upload_id = rs.upload_id AND r.sheet_index = rs.sheet_index
WHERE rs.role = 'Invoices' AND list_contains(rs.names, 'PO_NUMBER') AND r._row >= 1
