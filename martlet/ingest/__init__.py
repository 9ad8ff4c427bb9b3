"""Ingestion of CSV exports into typed tables, with rejected records quarantined and counted."""
