"""Warehouse load jobs: landing, staging, dimensions, calendar, fact and the daily run."""
