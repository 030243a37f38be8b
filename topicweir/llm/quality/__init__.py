"""Classify document quality with a model trained on labelled examples."""
