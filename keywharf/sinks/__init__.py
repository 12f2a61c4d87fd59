"""Sinks for keyed tables, CSV reports, databases and message topics."""
