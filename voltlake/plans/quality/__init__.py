"""Data quality checks for meter readings: validity, uniqueness and timeliness."""
