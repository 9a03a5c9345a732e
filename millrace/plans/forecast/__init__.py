"""Next-month sales forecasts for every scoring key, and their evaluation."""
