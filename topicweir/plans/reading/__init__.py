"""Record reading: read-committed filtering, decoding, event-time assignment and keying."""
