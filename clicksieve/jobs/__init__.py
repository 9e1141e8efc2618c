"""Idempotent batch jobs that write tables. Each returns its main result."""
