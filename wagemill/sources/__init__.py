"""Readers and writers for the paginated feed, CSV, Parquet tables, published releases and databases."""
