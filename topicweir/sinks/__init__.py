"""Sinks: tables with atomic, idempotent writes, and a quarantine for rejected rows."""
