"""Machine learning models trained on user behaviour."""
