"""Readers and writers for tables, CSV files, GeoJSON, databases and the shared working directory."""
