"""Models and forecasts that replace the firm's assumed settings with estimates from its data."""
