"""Plans over the coin price service and the coin topics."""
