"""Main-text extraction from web pages, using wrappers inferred per host."""
