"""Prices, returns and volatility."""
