"""Publish tables as messages and verify their delivery."""
