"""Aggregate turns into sessions: the session report and its intermediate tables."""
