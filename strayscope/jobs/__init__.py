"""Idempotent batch jobs that take directory paths and persist their results as tables."""
