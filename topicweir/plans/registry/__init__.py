"""Topic registry reading and validation, and alternative topic selection strategies."""
