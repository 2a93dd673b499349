"""Structured Streaming jobs that process delivered lines and the change feed."""
