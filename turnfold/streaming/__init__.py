"""Structured Streaming jobs that keep tables up to date while handling late and duplicate entries."""
