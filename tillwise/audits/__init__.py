"""Reports and checks on an assigned campaign."""
