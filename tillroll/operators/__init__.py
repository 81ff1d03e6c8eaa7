"""DataFrame-to-DataFrame operators of the warehouse, quality checks and models."""
