"""Cell-level comparison of saved plans with the values stored in the ledger."""
