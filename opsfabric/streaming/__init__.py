"""Structured Streaming jobs of the user pipeline."""
