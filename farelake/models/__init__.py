"""Forecasting, classification and clustering models trained on tap data."""
