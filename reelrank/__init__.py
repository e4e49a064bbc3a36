"""Features, candidates, ranking and corpus preparation as Spark jobs."""
