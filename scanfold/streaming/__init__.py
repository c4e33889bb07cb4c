"""Structured Streaming jobs that normalise uploads as they arrive."""
