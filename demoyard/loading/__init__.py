"""Ingestion of a demo's data files from source storage into a landing zone and tables."""
