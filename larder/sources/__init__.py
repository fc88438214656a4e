"""Readers for the raw inputs, the layered Parquet store and the shared scratch folder."""
