"""Read and audit the archive of daily folders."""
