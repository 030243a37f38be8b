"""Audits of the records the ingestion job read or missed, and who they are attributed to."""
