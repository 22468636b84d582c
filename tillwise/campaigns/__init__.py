"""Audiences, layouts, experiment cells, circulation and closure quotas."""
