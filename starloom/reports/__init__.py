"""Reports on ratings and sentiment by category, brand, product and reviewer."""
