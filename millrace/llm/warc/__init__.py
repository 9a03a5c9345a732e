"""Read and write web archives (WARC 1.1, ISO 28500) as tables of records and payload chunks."""
