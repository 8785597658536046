"""Whole jobs: model builds, the persistent warehouse, dashboards and per-query jobs."""
