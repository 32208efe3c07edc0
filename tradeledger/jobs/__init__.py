"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed tables it needs with declared schemas, builds one
DataFrame plan and returns its result; jobs that the ledger depends on also
write their table to the shared work folder.
"""
