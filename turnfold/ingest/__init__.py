"""Ingest nested tables, JSON lines and staged CSV files into flat, typed tables."""
