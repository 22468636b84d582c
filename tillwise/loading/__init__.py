"""Load raw extracts into conformed fact and dimension tables."""
