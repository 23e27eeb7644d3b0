"""Data-quality checks for the feeds, and reports on how failures affect the warehouse."""
