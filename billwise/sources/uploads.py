"""Upload records: which version of each workbook is active, and which changed.

``book_uploads`` has one row per received workbook file: its book, source
(``upload``, ``stored`` or ``bundled``), save time, size and SHA-256.  The
active version of a book is the best source present, then the latest save,
then the larger upload id.  All per-book choices are single aggregations, so
a book with many versions never needs a window or a sort of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Preference of upload sources, best first.
SOURCE_ORDER = ("upload", "stored", "bundled")


def source_rank(c: str | Column = "source") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    rank = F.lit(len(SOURCE_ORDER))
    for i, name in reversed(list(enumerate(SOURCE_ORDER))):
        rank = F.when(col == name, F.lit(i)).otherwise(rank)
    return rank


def preference(source: str | Column = "source", saved_at: str = "saved_at", upload_id: str = "upload_id") -> Column:
    """Larger is preferred: best source, then latest ``saved_at``, then larger ``upload_id``."""
    return F.struct((-source_rank(source)).alias("s"), F.col(saved_at).alias("t"), F.col(upload_id).alias("u"))


def active_snapshot(uploads: DataFrame) -> DataFrame:
    """The active version per book: (_book, upload_id, source, saved_at, sha256)."""
    best = (uploads.groupBy("_book")
            .agg(F.max_by(F.struct("upload_id", "source", "saved_at", "sha256"), preference()).alias("_a")))
    return best.select("_book", "_a.upload_id", "_a.source", "_a.saved_at", "_a.sha256")


def changed_books(uploads: DataFrame) -> DataFrame:
    """Per upload, CHANGED unless an earlier upload of the book had the same hash and size.

    Uploads of a book are ordered by ``saved_at`` then ``upload_id``; the
    first upload of each distinct content is the changed one.
    """
    content = ["_book", "sha256", "size_bytes"]
    firsts = (uploads.groupBy(*content)
              .agg(F.min(F.struct("saved_at", "upload_id")).alias("_first"))
              .select(*content, F.col("_first.upload_id").alias("_first_id")))
    return (uploads.join(firsts, content, "left")
            .select("upload_id", "_book", "saved_at", (F.col("upload_id") == F.col("_first_id")).alias("CHANGED")))
