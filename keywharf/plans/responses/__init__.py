"""Ingestion and health checks for the response logs of all four services."""
