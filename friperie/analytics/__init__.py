"""Reports on prices, supply and sales within one market."""
