"""Statistical models of ticks and quotes. Predictive models include evaluation on held-out data."""
