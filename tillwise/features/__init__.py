"""Member-by-week features."""
