"""Model training, inference and explainability."""
