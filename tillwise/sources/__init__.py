"""Data I/O: explicit schemas, delimited feeds, stored tables and job outputs."""
