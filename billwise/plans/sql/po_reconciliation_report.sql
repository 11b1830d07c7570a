-- po_reconciliation_report: reference query over the landed tables, for checking the Spark job.
WITH pk AS (SELECT DISTINCT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM po_headers WHERE NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL), p AS (
  SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, TRY_CAST(regexp_replace(PO_AMOUNT, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS amt FROM po_headers
), a AS (
  SELECT _book, po, COALESCE(arg_min_null(amt, _row), 0) AS amt FROM p WHERE po IS NOT NULL GROUP BY _book, po
), i AS (
  SELECT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, SUM(TRY_CAST(regexp_replace(INVOICE_AMOUNT, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6))) AS inv FROM invoice_headers GROUP BY 1, 2
), s AS (
  SELECT a._book, a.po AS PO_NUMBER, CAST(a.amt AS DECIMAL(38,6)) AS PO_AMOUNT,
         CAST(COALESCE(i.inv, 0) AS DECIMAL(38,6)) AS INVOICED,
         CAST(a.amt - COALESCE(i.inv, 0) AS DECIMAL(38,6)) AS VARIANCE,
         CASE WHEN abs(a.amt - COALESCE(i.inv, 0)) <= 0.01 THEN 'CLOSED' WHEN COALESCE(i.inv, 0) = 0 THEN 'OPEN' WHEN COALESCE(i.inv, 0) > 0 AND COALESCE(i.inv, 0) < a.amt THEN 'PARTIAL' WHEN COALESCE(i.inv, 0) > a.amt THEN 'OVER-INVOICED' ELSE 'OPEN' END AS PO_STATUS
  FROM a LEFT JOIN i ON a._book = i._book AND a.po = i.po
),
it AS (
  SELECT _book, _row, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS INVOICE_NUMBER, NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE, NULLIF(regexp_replace(MATERIAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS MATERIAL, NULLIF(regexp_replace(DESCRIPTION, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS DESCRIPTION, NULLIF(regexp_replace(QTY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS QTY, NULLIF(regexp_replace(UNIT, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS UNIT, NULLIF(regexp_replace(UNIT_PRICE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS UNIT_PRICE, NULLIF(regexp_replace(LINE_TOTAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE_TOTAL FROM invoice_lines
), h AS (
  SELECT _book, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po FROM invoice_headers
), b AS (
  SELECT it._book, h.po AS PO_NUMBER, it.LINE,
         CAST(SUM(COALESCE(TRY_CAST(regexp_replace(it.QTY, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), 0)) AS DECIMAL(38,6)) AS BILLED_QTY,
         CAST(SUM(COALESCE(TRY_CAST(regexp_replace(it.LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), 0)) AS DECIMAL(38,6)) AS BILLED_AMT
  FROM it JOIN h ON it._book = h._book AND it.INVOICE_NUMBER = h.inv
  WHERE h.po IS NOT NULL
  GROUP BY it._book, h.po, it.LINE
), pl AS (
  SELECT _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER, NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE, NULLIF(regexp_replace(MATERIAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS MATERIAL, NULLIF(regexp_replace(DESCRIPTION, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS DESCRIPTION, NULLIF(regexp_replace(QTY, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS QTY, NULLIF(regexp_replace(UNIT_PRICE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS UNIT_PRICE, NULLIF(regexp_replace(LINE_TOTAL, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE_TOTAL FROM po_lines
), m AS (
  SELECT pl.*, COALESCE(b.BILLED_QTY, 0) AS BILLED_QTY, COALESCE(b.BILLED_AMT, 0) AS BILLED_AMT
  FROM pl LEFT JOIN b ON pl._book = b._book AND pl.PO_NUMBER = b.PO_NUMBER AND pl.LINE IS NOT DISTINCT FROM b.LINE
  WHERE pl.PO_NUMBER IS NOT NULL
), r AS (
  SELECT m.*, CAST(TRY_CAST(regexp_replace(LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS PO_LINE_TOTAL,
         CAST(greatest(COALESCE(TRY_CAST(regexp_replace(QTY, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), 0) - BILLED_QTY, 0) AS DECIMAL(38,6)) AS REMAIN_QTY,
         CAST(greatest(COALESCE(TRY_CAST(regexp_replace(LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), 0) - BILLED_AMT, 0) AS DECIMAL(38,6)) AS REMAIN_AMT
  FROM m
),
ic AS (SELECT _book, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, COUNT(*) AS n FROM invoice_headers GROUP BY 1, 2),
pii AS (SELECT it._book, h.po, COUNT(*) AS n FROM it JOIN h ON it._book = h._book AND it.INVOICE_NUMBER = h.inv GROUP BY 1, 2),
ol AS (SELECT _book, PO_NUMBER AS po, COUNT(*) AS n, SUM(REMAIN_AMT) AS amt FROM r WHERE REMAIN_QTY > 0 OR REMAIN_AMT > 0 GROUP BY 1, 2)
SELECT s.*, COALESCE(ic.n, 0) AS INVOICES, COALESCE(pii.n, 0) AS ITEMS, COALESCE(ol.n, 0) AS OPEN_LINES,
       CAST(COALESCE(ol.amt, 0) AS DECIMAL(38,6)) AS OPEN_AMOUNT
FROM s LEFT JOIN ic ON s._book = ic._book AND s.PO_NUMBER = ic.po
LEFT JOIN pii ON s._book = pii._book AND s.PO_NUMBER = pii.po
LEFT JOIN ol ON s._book = ol._book AND s.PO_NUMBER = ol.po
