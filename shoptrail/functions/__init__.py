"""Column expressions for parsing and classifying action log fields."""
