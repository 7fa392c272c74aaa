"""Readers and writers for the paginated feed, CSV, GeoJSON, Parquet and scratch tables."""
