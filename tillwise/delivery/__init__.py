"""File exports for print vendors and partners, and tables for campaign measurement."""
