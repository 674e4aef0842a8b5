"""Data access and storage: source tables, output tables and shared scratch space."""
