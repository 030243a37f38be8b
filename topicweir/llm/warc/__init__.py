"""Read and write web archives in the WARC format."""
