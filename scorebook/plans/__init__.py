"""Idempotent batch jobs that update the warehouse."""
