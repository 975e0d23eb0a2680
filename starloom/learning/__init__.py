"""Models learned from the warehouse: classifiers, rating offsets, recommendations, clusters."""
