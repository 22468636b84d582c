"""Column expressions shared by all jobs: fiscal weeks, text parsing, hashing and business rule predicates."""
