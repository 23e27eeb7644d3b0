"""Tests that jobs limit computation and data movement without changing their results."""
