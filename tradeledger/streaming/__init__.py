"""Structured Streaming jobs that keep the typed fills and the ledger current."""
