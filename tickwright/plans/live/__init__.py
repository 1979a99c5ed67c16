"""Plans that replay the recorded ticks and bars as live streams."""
