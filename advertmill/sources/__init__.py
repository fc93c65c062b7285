"""Readers for input tables and landing files, and idempotent writers for job results."""
