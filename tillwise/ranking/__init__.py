"""Strategies for ranking each member's offers."""
