"""DataFrame transformations that depend only on schemas, not on where tables are stored."""
