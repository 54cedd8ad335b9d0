"""Approximate aggregations using small, mergeable sketches to avoid shuffling every value."""
