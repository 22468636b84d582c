"""General-purpose DataFrame operators that stay distributed regardless of input size or skew."""
