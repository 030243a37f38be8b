"""Encode and decode texts with a byte-level BPE vocabulary."""
