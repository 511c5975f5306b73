"""Structured Streaming jobs that keep billing results current as ledger rows arrive."""
