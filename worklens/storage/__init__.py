"""Storage layer: Parquet tables with atomic commits, write guards and shared scratch space."""
