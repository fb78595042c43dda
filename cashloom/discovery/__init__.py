"""Data discovery: profile how an undocumented source system populates, links and updates its tables."""
