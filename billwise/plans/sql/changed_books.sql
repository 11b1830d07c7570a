-- changed_books: reference query over the landed tables, for checking the Spark job.
SELECT upload_id, _book, saved_at, NOT EXISTS (
  SELECT 1 FROM book_uploads e WHERE e._book = u._book AND e.sha256 = u.sha256 AND e.size_bytes = u.size_bytes
    AND (e.saved_at < u.saved_at OR (e.saved_at = u.saved_at AND e.upload_id < u.upload_id))) AS CHANGED
FROM book_uploads u
