"""Ledger domain logic: keys, invoices, exchange rates, bank accounts, customers and counters."""
