"""Plans over intraday ticks and minute bars."""
