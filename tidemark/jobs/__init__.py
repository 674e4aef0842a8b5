"""Batch jobs that keep tables up to date. Each is safe to rerun or restart after a failure."""
