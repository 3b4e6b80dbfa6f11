"""Fault detection, classification and reporting."""
