"""Folders and Parquet tables with atomic commits."""
