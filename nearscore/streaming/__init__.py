"""Structured Streaming jobs: listing files and search requests as streams."""
