"""Readers and writers: source tables, landed records and responses, caches and exports."""
