"""Batch jobs that write the lake: ingest, staging, warehouse, reports, export and the daily run."""
