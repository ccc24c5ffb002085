"""Readers and explicit schemas for the landed tables and the JSON payloads inside them."""

from pitwall.sources.landing import Landing, read_landing, read_table

__all__ = ["Landing", "read_landing", "read_table"]
