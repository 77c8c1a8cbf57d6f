"""Idempotent batch jobs that write tables. Each takes a source and a target folder."""
