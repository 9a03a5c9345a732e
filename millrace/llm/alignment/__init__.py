"""Token alignment between two tokenizations of the same texts."""
