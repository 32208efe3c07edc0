"""DataFrame-to-DataFrame operators of the trade ledger."""
