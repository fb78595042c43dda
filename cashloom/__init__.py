"""Accounts receivable cash receipt processing on Spark: ingestion, planning, posting and reconciliation."""
