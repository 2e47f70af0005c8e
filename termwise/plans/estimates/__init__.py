"""Approximate aggregates with known error bounds, using small mergeable sketches to avoid shuffling every row."""
