"""Models that make synthetic data more realistic than a profile alone, or evaluate its realism."""
