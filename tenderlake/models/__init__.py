"""Machine learning models trained on the notices."""
