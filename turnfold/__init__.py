"""Turnfold uses Spark to aggregate turns from chat and voice bot logs into one row per session."""
