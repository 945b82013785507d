"""Pipelines built from the operators: ingest, enrichment and the whole job."""
