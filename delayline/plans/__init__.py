"""Composite dataflows: publish a fact table, ingest a topic, recover from failures."""
