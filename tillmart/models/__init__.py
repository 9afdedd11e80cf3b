"""Models trained on order data. Each predictive model is evaluated against a baseline on held-out data."""
