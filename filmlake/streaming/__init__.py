"""Structured Streaming jobs over the rating history feed."""
