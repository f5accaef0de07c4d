"""Reusable functions that build Column expressions."""
