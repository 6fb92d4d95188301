"""Inputs: text folders (batch and stream), Kafka topics and a parallel
user-defined source with per-partition hooks."""
