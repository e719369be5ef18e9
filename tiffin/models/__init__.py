"""Models trained on the order history, each evaluated against a simple baseline."""
