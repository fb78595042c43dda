"""Generic DataFrame operators that are independent of the ledger and stay parallel under key skew."""
