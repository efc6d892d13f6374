"""Structured Streaming versions of the suggestion and factoid-update jobs."""
