"""Forecasts and models trained on the meter readings."""
