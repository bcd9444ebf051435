"""End-of-day processing and publishing."""
