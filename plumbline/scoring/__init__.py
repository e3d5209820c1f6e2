"""Scoring request processing and prediction log analysis."""
