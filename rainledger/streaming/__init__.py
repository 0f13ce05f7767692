"""Structured Streaming jobs that incrementally update tables as new rows arrive.

Rows may arrive months late and must not be dropped, so watermarks cannot be used to evict state.
The jobs therefore keep their state in their target tables rather than in executor memory.
"""
