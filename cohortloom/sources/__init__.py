"""Readers and writers for source tables, CSV deliveries and job outputs."""
