"""Structured Streaming loads of newly landed data."""
