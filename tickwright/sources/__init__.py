"""Market data sources: archived tables, delivered files, topics and the price service."""
