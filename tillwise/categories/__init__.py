"""Product profiles and promotion exclusions at the four product hierarchy levels."""
