"""Atomic, idempotent posting to a working copy of the ledger."""
