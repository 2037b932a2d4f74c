"""Readers and writers for CSV exports, Parquet snapshots, tables and saved models."""
