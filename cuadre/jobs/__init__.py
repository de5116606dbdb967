"""Restartable batch jobs that write tables and files to a work area."""
