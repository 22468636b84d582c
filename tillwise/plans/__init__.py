"""Resumable multi-stage pipelines: weekly load, member cube and campaign."""
