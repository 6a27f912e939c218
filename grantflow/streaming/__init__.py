"""Structured Streaming jobs: the rule change feed and the request log read as streams."""
