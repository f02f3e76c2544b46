"""Structured Streaming jobs over the feeds: upserts and continuously kept reports."""
