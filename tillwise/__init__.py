"""Spark jobs for retail analytics and offer targeting at a membership retailer."""
