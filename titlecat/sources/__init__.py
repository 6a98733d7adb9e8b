"""Readers and writers: stored tables, landed API pages, CSV snapshots and versioned tables."""
