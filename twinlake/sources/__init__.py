"""Catalog folders, text sinks, the profile store and ingestion."""
