"""Outputs: typed and quarantine tables, split and labelled folders,
exactly-once delivery groups, Kafka topics, JDBC tables and key-value
hashes."""
