"""Reconcile stored lines, headers and balances against recomputed values."""
