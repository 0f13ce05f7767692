"""Batch jobs that read input folders, maintain the caches and publish outputs."""
