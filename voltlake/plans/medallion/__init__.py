"""Jobs that load the bronze, silver and gold layers from the Kafka topic."""
