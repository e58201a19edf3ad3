"""Batch jobs run by a scheduler. Each is idempotent and safe to rerun or restart."""
