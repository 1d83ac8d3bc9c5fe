"""Orchestration of Spark actions: SQL batches, table pipelines and named stages."""
