"""Streaming jobs replayed from stored tables."""
