"""Measure drift between current data and a model's training data."""
