"""Jobs that prepare text corpora: deduplication, scoring, scanning, tokens, archives and search."""
