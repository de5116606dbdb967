"""Readers for stored tables, legacy files, topic messages and relational databases."""
