"""Batch jobs that maintain stored tables: ingestion, the warehouse build, extracts and incremental updates."""
