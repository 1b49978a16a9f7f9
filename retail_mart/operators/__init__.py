"""DataFrame -> DataFrame steps: cleaning, star schema, quality checks, reports, measures and statistics."""
