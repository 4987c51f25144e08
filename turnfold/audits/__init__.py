"""Data quality checks for the logs, load requests, target table and collected contact details."""
