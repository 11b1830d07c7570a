-- overbilled_lines: reference query over the landed tables, for checking the Spark job.
WITH h AS (
  SELECT _book, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS po, _loaded_at AS landed FROM invoice_headers
), i AS (
  SELECT _book, NULLIF(regexp_replace(INVOICE_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS inv, NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS line, COALESCE(TRY_CAST(regexp_replace(QTY, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), 0) AS qty,
         COALESCE(TRY_CAST(regexp_replace(LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), 0) AS amt, _loaded_at AS landed FROM invoice_lines
), e AS (
  SELECT i._book, h.po, i.line, i.inv, i.qty, i.amt, greatest(i.landed, h.landed) AS at
  FROM i JOIN h ON i._book = h._book AND i.inv = h.inv WHERE h.po IS NOT NULL
), p AS (
  SELECT row_number() OVER () AS id, _book, _row, NULLIF(regexp_replace(PO_NUMBER, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS PO_NUMBER, NULLIF(regexp_replace(LINE, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS LINE,
         TRY_CAST(regexp_replace(QTY, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS ORDERED_QTY, TRY_CAST(regexp_replace(LINE_TOTAL, '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS ORDERED_AMT FROM po_lines
), b AS (
  SELECT _book, po, line, SUM(qty) AS qty, SUM(amt) AS amt FROM e GROUP BY ALL
), o AS (
  SELECT p.*, COALESCE(b.qty, 0) AS BILLED_QTY, COALESCE(b.amt, 0) AS BILLED_AMT
  FROM p LEFT JOIN b ON p._book = b._book AND p.PO_NUMBER = b.po AND p.LINE IS NOT DISTINCT FROM b.line
  WHERE p.PO_NUMBER IS NOT NULL AND (COALESCE(COALESCE(b.qty, 0) > ORDERED_QTY, false) OR COALESCE(COALESCE(b.amt, 0) > ORDERED_AMT, false))
), m AS (
  SELECT DISTINCT o.id, e.at, SUM(e.qty) OVER w AS qty, SUM(e.amt) OVER w AS amt
  FROM o JOIN e ON o._book = e._book AND o.PO_NUMBER = e.po AND o.LINE IS NOT DISTINCT FROM e.line
  WINDOW w AS (PARTITION BY o.id ORDER BY e.at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT o.id, (SELECT MAX(m.at) FROM m WHERE m.id = o.id AND NOT COALESCE(m.qty > o.ORDERED_QTY, false)
                AND NOT COALESCE(m.amt > o.ORDERED_AMT, false)) AS last_within,
         COALESCE(0 > o.ORDERED_QTY, false) OR COALESCE(0 > o.ORDERED_AMT, false) AS always FROM o
), t AS (
  SELECT s.id, MIN(m.at) AS since FROM s JOIN m ON m.id = s.id
  WHERE CASE WHEN s.last_within IS NULL THEN NOT s.always ELSE m.at > s.last_within END GROUP BY s.id
)
SELECT o._book, o._row, o.PO_NUMBER, o.LINE, o.ORDERED_QTY, CAST(o.BILLED_QTY AS DECIMAL(38,6)) AS BILLED_QTY,
       CASE WHEN o.ORDERED_QTY IS NOT NULL THEN CAST(greatest(o.BILLED_QTY - o.ORDERED_QTY, 0) AS DECIMAL(38,6)) END AS OVER_QTY,
       o.ORDERED_AMT, CAST(o.BILLED_AMT AS DECIMAL(38,6)) AS BILLED_AMT,
       CASE WHEN o.ORDERED_AMT IS NOT NULL THEN CAST(greatest(o.BILLED_AMT - o.ORDERED_AMT, 0) AS DECIMAL(38,6)) END AS OVER_AMT,
       t.since AS OVER_SINCE,
       (SELECT list_sort(list(DISTINCT e.inv)) FROM e WHERE e._book = o._book AND e.po = o.PO_NUMBER
        AND e.line IS NOT DISTINCT FROM o.LINE AND e.at = t.since) AS INVOICES
FROM o LEFT JOIN t ON t.id = o.id
