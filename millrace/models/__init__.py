"""Models that are fitted or applied by Spark jobs."""
