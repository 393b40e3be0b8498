"""Structured Streaming jobs: the claim status feed and the streaming profile."""
