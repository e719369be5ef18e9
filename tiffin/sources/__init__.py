"""Data sources: stored tables, CSV extracts, record logs and message brokers."""
