"""Sketches, fitted models and forecasts over the price history."""
