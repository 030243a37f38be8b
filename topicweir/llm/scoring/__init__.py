"""Score texts with language models trained on the corpus itself."""
