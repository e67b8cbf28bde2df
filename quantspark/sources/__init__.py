"""Readers of landed tables and payloads, and writers of derived tables."""
