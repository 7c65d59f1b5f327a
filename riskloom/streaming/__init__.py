"""Continuous scoring of request files with Structured Streaming."""
