"""Structured Streaming versions of the incremental summaries and the batch loads."""
