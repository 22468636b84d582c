"""Propensity models that predict member visits and spend."""
