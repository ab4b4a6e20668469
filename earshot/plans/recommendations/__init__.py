"""Top-k queries against a saved model."""
