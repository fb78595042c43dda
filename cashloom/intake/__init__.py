"""Ingest uploaded remittance files as typed payment lines."""
