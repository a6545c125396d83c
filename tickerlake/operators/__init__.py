"""Reusable DataFrame operators: latest row per key, snapshots, bar series."""
