"""Operators for preparing text corpora: scoring, encoding, de-duplication, scanning and formatting."""
