"""The search market: dynamic-schema listings under a four-level taxonomy, saved as snapshots."""
