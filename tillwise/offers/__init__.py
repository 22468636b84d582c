"""The offer catalogue and candidate offers for each member."""
