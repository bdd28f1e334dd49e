"""Ingestion of landed documents into typed, cleaned rows."""
