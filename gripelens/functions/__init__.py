"""Row-level column functions that neither shuffle data nor trigger Spark jobs."""
