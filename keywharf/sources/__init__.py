"""Data sources: files, catalog tables, SQL queries, databases and web services."""
