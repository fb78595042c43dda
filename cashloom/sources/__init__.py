"""Read ledger tables and exports, and write results safely."""
