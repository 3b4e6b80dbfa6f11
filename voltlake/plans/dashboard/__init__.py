"""Jobs for the dashboard's tiles, charts and tables.

Jobs that accept ``start`` and ``end`` filter to the half-open interval ``[start, end)``.
"""
