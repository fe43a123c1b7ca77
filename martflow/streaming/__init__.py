"""Incremental jobs: landing, per-batch state, incremental history and the medallion refresh."""
