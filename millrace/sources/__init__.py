"""I/O for input tables, CSV and text files, job outputs, and sorted and mutable tables."""
