"""Structured Streaming jobs: continuous loading, cleaning and bar maintenance."""
