"""Storage layer: the warehouse's Parquet tables and per-run scratch space."""
