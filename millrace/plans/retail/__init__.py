"""Daily shop sales: loading, cleaning, monthly summaries and the feature panel."""
