"""Topic model training, inference and selection."""
