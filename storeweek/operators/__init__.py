"""General table operators: latest-load state, SCD merges, quality checks."""
