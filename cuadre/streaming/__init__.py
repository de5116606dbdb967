"""Structured Streaming consumers of the transfer topics, the ledger and the service logs."""
