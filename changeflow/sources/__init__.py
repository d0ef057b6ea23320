"""Reading keyed logs and writing results: files, and Kafka where its connector is present."""
