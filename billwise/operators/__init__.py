"""DataFrame -> DataFrame operators over the four landed sheet tables.

Inputs are the raw landed tables (all business cells text, plus ``_book`` and
``_row``).  Every operator cleans what it reads, so callers never pre-process.
"""
