"""Stateful participants in the transfer saga. Each processes numbered batches from a batch job or a stream.

A service first persists a batch's decisions to one table, then derives its other tables from the persisted rows.
Processing is idempotent: every write is keyed by batch ID and every read excludes that batch, so retrying a batch
after a failure at any point writes the missing tables and changes nothing else.

As a stream ``consumer``, a service reads the state of earlier batches from Spark's state store instead of its tables.
"""
