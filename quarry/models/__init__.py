"""MLlib training, scoring and evaluation jobs."""
