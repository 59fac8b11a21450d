"""Idempotent batch jobs that ingest deliveries and publish tables."""
