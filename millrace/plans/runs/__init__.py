"""Training log analysis: learning curves, best epochs and early stopping."""
