"""Learn the source system's undocumented rules from historical data."""
