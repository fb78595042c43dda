"""Planning: transform typed payment lines into the ledger rows that would record them."""
