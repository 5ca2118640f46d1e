"""Reusable DataFrame-to-DataFrame operators: populations, bands, regression, neighbours, graphs."""
