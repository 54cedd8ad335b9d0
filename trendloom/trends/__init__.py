"""Trend analysis over entity mentions.

Mentions are pre-aggregated by entity and period before any window or join. An entity's window
partition therefore holds at most one row per day, however skewed the mentions are.
"""
