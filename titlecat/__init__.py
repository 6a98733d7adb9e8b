"""Spark-native ingestion, cleaning and reporting for a catalogue of animated titles.

The package turns landed API pages and raw title records into a clean, keyed
catalogue, keeps per-run snapshots and an audit log, and offers reports over the
catalogue and the run log, all as lazily composed DataFrame operators.
"""

__version__ = "0.1.0"
