"""Column expressions for row-level logic shared by all jobs."""
