"""Reusable DataFrame operators: lookups, histograms, grids, models, patterns, sketches."""
