"""Batch operators over facts, served rows, topic messages, the ledger and the log."""
