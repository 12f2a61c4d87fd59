"""Weather pipelines: geocoding, observation ingestion and historical analysis."""
