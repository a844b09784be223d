"""Structured Streaming jobs that keep labels and hospital counts current."""
