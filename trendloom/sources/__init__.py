"""Readers and writers for input tables, text files, partitioned datasets and warehouse tables."""
