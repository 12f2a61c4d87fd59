"""Bike-share trips: the daily report, audits, station statistics and ML models."""
