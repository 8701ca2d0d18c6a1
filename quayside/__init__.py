"""Batch and streaming ingestion and enrichment jobs for Apache Spark."""
