"""Serving metrics derived from the prediction log and scraped time series."""
