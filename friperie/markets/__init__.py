"""Comparisons across the catalogue, search and shop markets."""
