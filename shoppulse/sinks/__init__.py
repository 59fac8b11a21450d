"""Idempotent sinks that stay consistent when a write is retried, replayed or interrupted."""
