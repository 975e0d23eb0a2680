"""Streaming loads and reports that process new files several times a day and survive restarts."""
