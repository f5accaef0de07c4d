"""Item conditions: a shared four-level scale and extraction from listing detail pages."""
