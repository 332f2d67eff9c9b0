"""Structured Streaming jobs: the per-batch loader and the stream runner."""
