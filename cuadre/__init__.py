"""Ledger loading, settlement and audit analytics for retail banking on Apache Spark."""
