"""Historical analysis: change tracking and point-in-time lookups as of each review."""
