"""Structured Streaming versions of the ledger append and the daily totals view."""
