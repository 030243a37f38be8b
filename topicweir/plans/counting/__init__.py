"""Counting and grouping records per source and window."""
