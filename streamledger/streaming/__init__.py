"""Structured Streaming jobs.

``job.start(source)`` runs a job until stopped; ``job.drain(source)`` processes all available data
and returns. Both are safe to retry after any failure without losing or duplicating results.
"""
