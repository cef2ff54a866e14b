"""Readers for the shop's tables, CSV exports and topic messages."""
