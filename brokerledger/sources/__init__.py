"""Readers for the system tables and the landed files."""

from brokerledger.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
