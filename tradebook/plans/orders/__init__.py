"""Order ingestion, validation and profiling."""
