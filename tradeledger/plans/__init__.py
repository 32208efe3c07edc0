"""Composed ledger plans: the trade ledger, refreshes and exports."""
