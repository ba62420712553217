"""Readers with declared schemas, table writers and the CSV export ingest."""
