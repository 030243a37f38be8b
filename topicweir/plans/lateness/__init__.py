"""Analyse watermarks, arrival delays and out-of-order records to tune allowed lateness."""
