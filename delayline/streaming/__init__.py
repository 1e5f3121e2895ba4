"""Structured Streaming aggregations over a topic, with state kept in the query checkpoint."""
