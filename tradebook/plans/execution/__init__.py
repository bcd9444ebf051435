"""Execution quality and back-office checks."""
