"""Streaming jobs that incrementally update a stored table as input files arrive.

Each call processes the files added since the last call with the same `output_dir`, stops, and
returns the table. Late data is always accepted, so there are no watermarks.
"""
