"""Parallel corpus jobs: alignment, character encoding, translation and evaluation."""
