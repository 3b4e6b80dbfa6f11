"""Jobs that decode, audit and publish Kafka messages."""
