"""Readers for stored tables, CSV exports and the message topic."""
