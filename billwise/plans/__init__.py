"""Runnable jobs: each function takes (spark, tables folder) and returns a DataFrame."""
