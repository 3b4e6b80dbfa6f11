"""Data sources: archived tables, the live Kafka topic and message payload parsing."""
