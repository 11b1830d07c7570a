-- active_snapshot_rows: reference query over the landed tables, for checking the Spark job.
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
), u AS (SELECT DISTINCT upload_id FROM sheet_rows),
p AS (SELECT u.upload_id, rs.names, rs.data_rows FROM u LEFT JOIN rs ON rs.upload_id = u.upload_id AND rs.role = 'POs'), f AS (
SELECT upload_id, 'POs' AS ROLE, '*' AS "COLUMN", 'fatal' AS SEVERITY FROM p WHERE names IS NULL OR COALESCE(data_rows, 0) = 0
UNION ALL SELECT upload_id, 'POs', 'PO_NUMBER', 'fatal' FROM p WHERE names IS NOT NULL AND NOT COALESCE(list_contains(names, 'PO_NUMBER'), false)
UNION ALL SELECT upload_id, 'POs', 'PO_AMOUNT', 'warn' FROM p WHERE names IS NOT NULL AND NOT COALESCE(list_contains(names, 'PO_AMOUNT'), false)
UNION ALL SELECT upload_id, 'Invoices', 'PO_NUMBER', 'fatal' FROM rs WHERE role = 'Invoices' AND NOT COALESCE(list_contains(names, 'PO_NUMBER'), false)
UNION ALL SELECT upload_id, 'Invoices', 'INVOICE_NUMBER', 'warn' FROM rs WHERE role = 'Invoices' AND NOT COALESCE(list_contains(names, 'INVOICE_NUMBER'), false)
UNION ALL SELECT upload_id, 'Invoices', 'INVOICE_AMOUNT', 'warn' FROM rs WHERE role = 'Invoices' AND NOT COALESCE(list_contains(names, 'INVOICE_AMOUNT'), false)
UNION ALL SELECT upload_id, 'POItems', 'PO_NUMBER', 'fatal' FROM rs WHERE role = 'POItems' AND NOT list_has_any(names, ['PO_NUMBER', 'PO No', 'PONUMBER', 'PO'])
UNION ALL SELECT upload_id, 'POItems', 'LINE', 'fatal' FROM rs WHERE role = 'POItems' AND NOT list_has_any(names, ['LINE', 'LINE_NO', 'ITEM', 'ITEM_NO', 'PO_LINE'])
), eligible AS (
  SELECT b.* FROM book_uploads b
  WHERE EXISTS (SELECT 1 FROM sheet_rows s WHERE s.upload_id = b.upload_id)
    AND NOT EXISTS (SELECT 1 FROM f WHERE f.upload_id = b.upload_id AND f.SEVERITY = 'fatal'
                    AND f.ROLE IN ('POs', 'Invoices'))
), active AS (
  SELECT upload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY _book ORDER BY
      CASE source WHEN 'upload' THEN 0 WHEN 'stored' THEN 1 WHEN 'bundled' THEN 2 ELSE 3 END,
      saved_at DESC, upload_id DESC) AS rn FROM eligible) t WHERE rn = 1
)
SELECT upload_id, _book, sheet, sheet_index, _row, cells FROM sheet_rows WHERE upload_id IN (SELECT upload_id FROM active)
