"""Data-quality checks and reconciliation against control totals."""
