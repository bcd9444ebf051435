"""Structured Streaming jobs. Each can stop at any point and resume without data loss or duplicates."""
