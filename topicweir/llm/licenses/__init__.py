"""Detect licence texts and notices."""
