"""End-to-end warehouse pipelines, from landing files to loaded tables."""
