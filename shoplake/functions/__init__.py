"""Column expressions and aggregate building blocks shared by the jobs."""
