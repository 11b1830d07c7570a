-- active_snapshot: reference query over the landed tables, for checking the Spark job.
SELECT _book, upload_id, source, saved_at, sha256 FROM (
  SELECT *, row_number() OVER (PARTITION BY _book ORDER BY
    CASE source WHEN 'upload' THEN 0 WHEN 'stored' THEN 1 WHEN 'bundled' THEN 2 ELSE 3 END,
    saved_at DESC, upload_id DESC) AS rn
  FROM book_uploads) t WHERE rn = 1
