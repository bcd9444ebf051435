"""Exposure, drawdown and stress testing."""
