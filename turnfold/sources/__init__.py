"""Readers and writers for logs, exported files, the staging area and tables."""
