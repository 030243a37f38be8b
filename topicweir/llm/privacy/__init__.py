"""Detect and redact personal data (PII)."""
