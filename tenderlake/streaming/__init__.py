"""Restartable topic consumers, each with its own checkpoint."""
