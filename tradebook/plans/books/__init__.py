"""Positions, cash and P&L."""
