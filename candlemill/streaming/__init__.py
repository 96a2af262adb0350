"""Structured Streaming jobs for live bars and incoming files."""
