"""Analytical queries over the star schema and the cleansed order lines."""
