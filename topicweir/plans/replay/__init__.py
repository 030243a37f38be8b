"""Log replay: replay requests, offset gaps and backfill plans."""
