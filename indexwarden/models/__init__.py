"""Model-based checks that learn baselines from the data instead of using fixed thresholds."""
