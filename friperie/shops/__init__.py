"""Brand-owned resale shops: paginated product documents, articles and price lists."""
