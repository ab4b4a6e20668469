"""Read and validate a delivery of raw files, and merge it into stored tables."""
