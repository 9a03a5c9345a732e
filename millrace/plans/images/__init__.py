"""Labelled image jobs: validation, augmentation, classification and 2D embeddings."""
