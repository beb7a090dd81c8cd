"""Readers for raw data sources: Parquet, JSON Lines, CSV batches and the record log."""
