"""The catalogue market: paginated feeds of fixed-schema listings per brand and flat category."""
