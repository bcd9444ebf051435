"""Data sources and sinks: schemas, input tables, published daily datasets and stored tables."""
