"""Text preparation for language model training: extract, filter, deduplicate, score, mix, pack."""
