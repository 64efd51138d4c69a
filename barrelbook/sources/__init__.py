"""Readers and writers for Parquet snapshots, landed CSV files, sheets, databases and exports."""
