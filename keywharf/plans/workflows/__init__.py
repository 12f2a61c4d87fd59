"""Resumable jobs composed of multiple load and publish steps."""
