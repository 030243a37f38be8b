"""Input table schemas and readers for file or catalog archives and Kafka."""
