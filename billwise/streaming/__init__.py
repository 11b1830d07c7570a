"""Keeping reconciliation outputs current while invoice rows stream in."""
