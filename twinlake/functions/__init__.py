"""Column expressions and DataFrame helpers shared by all jobs."""
