"""Product graph analysis based on related-product links and shared reviewers."""
