"""Models trained on feed history. Callers select the training data."""
