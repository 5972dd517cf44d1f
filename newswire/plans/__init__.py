"""Runnable jobs: read the tables, run an analysis, store or return the result."""
